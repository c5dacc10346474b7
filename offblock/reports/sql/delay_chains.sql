-- Unbroken runs of late departures in an aircraft's day. In a run, both ways of numbering its legs rise in step.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY tail_num, day ORDER BY departure, flight_id) AS leg,
        row_number() OVER (PARTITION BY tail_num, day, dep_del15 ORDER BY departure, flight_id) AS leg_of_its_kind
    FROM flown_flights
    WHERE tail_num <> '' AND departure IS NOT NULL
)
SELECT arg_min(flight_id, leg) AS first_flight_id, arg_max(flight_id, leg) AS last_flight_id, tail_num, day AS fl_date,
    arg_min(origin, leg) AS first_origin, count(*) AS legs, sum(dep_delay_new) AS delay_minutes
FROM numbered
WHERE dep_del15 = 1
GROUP BY tail_num, day, leg - leg_of_its_kind
