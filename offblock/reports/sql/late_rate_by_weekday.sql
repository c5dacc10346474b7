-- The shares of late departures and arrivals on each day of the week.
SELECT day_of_week, avg(dep_del15) AS dep_late_rate, avg(arr_del15) AS arr_late_rate
FROM flown_flights
GROUP BY ALL
ORDER BY day_of_week
