-- The shares of late departures and arrivals of each carrier.
SELECT op_unique_carrier AS carrier, avg(dep_del15) AS dep_late_rate, avg(arr_del15) AS arr_late_rate
FROM flown_flights
GROUP BY ALL
ORDER BY dep_late_rate DESC NULLS LAST
