-- Every flown flight with the number and the mean departure delay of its carrier's flights on earlier days.
WITH days AS (
    SELECT op_unique_carrier, day, count(dep_delay_new) AS flights, sum(dep_delay_new) AS minutes
    FROM flown_flights
    GROUP BY ALL
), history AS (
    SELECT today.op_unique_carrier, today.day, sum(earlier.flights) AS flights, sum(earlier.minutes) AS minutes
    FROM days AS today
    JOIN days AS earlier ON earlier.op_unique_carrier = today.op_unique_carrier AND earlier.day < today.day
    GROUP BY ALL
)
SELECT flight_id, op_unique_carrier, coalesce(flights, 0)::BIGINT AS earlier_flights,
    minutes / flights AS mean_delay_minutes
FROM flown_flights LEFT JOIN history USING (op_unique_carrier, day)
