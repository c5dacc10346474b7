-- Every clean flight with the departures from its origin in the three hours up to its cutoff, and those overdue then.
WITH asked AS (
    SELECT flight_id, origin, crs_dep_timestamp - INTERVAL 2 HOUR AS two_hour FROM flights_clean
), departures AS (
    SELECT origin, crs_dep_timestamp AS due, greatest(trunc(dep_delay_new), 0)::BIGINT AS delay,
        due + to_minutes(delay) AS gone
    FROM flights_clean
    WHERE crs_dep_timestamp IS NOT NULL AND dep_delay_new IS NOT NULL
), pairs AS (
    SELECT flight_id, delay, gone > two_hour - INTERVAL 3 HOUR AND gone <= two_hour AS is_recent,
        due <= two_hour - INTERVAL 15 MINUTE AND gone > two_hour AS is_overdue
    FROM asked LEFT JOIN departures USING (origin)
    WHERE two_hour IS NOT NULL
), backlog AS (
    SELECT flight_id, count(*) FILTER (is_recent) AS recent_departures,
        count(*) FILTER (is_recent AND delay >= 15) AS recent_late, avg(delay) FILTER (is_recent) AS mean_delay_minutes,
        count(*) FILTER (is_overdue) AS overdue_flights
    FROM pairs
    GROUP BY flight_id
)
SELECT * FROM asked LEFT JOIN backlog USING (flight_id)
