-- The flown and the late departures per airport and clock hour.
SELECT origin, date_trunc('hour', departure) AS hour_start, count(*) AS flights, count(dep_del15) AS labelled_flights,
    count(*) FILTER (dep_del15 = 1) AS late_flights, avg(dep_del15) AS dep_late_rate
FROM flown_flights
WHERE departure IS NOT NULL
GROUP BY ALL
