-- The shares of late departures and arrivals among the flights that leave each airport.
SELECT origin, avg(dep_del15) AS dep_late_rate, avg(arr_del15) AS arr_late_rate
FROM flown_flights
GROUP BY ALL
ORDER BY dep_late_rate DESC NULLS LAST
