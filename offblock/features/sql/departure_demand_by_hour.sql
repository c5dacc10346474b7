-- Every scheduled flight with the number of departures at its origin in the same clock hour.
SELECT flight_id, origin, date_trunc('hour', departure) AS hour_start,
    nullif(count(departure) OVER (PARTITION BY origin, date_trunc('hour', departure)), 0) AS departures
FROM scheduled_flights
