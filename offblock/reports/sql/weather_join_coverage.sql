-- For each origin, the flights by the first reason that they have no report, and the age of the others' reports.
WITH classed AS (
    SELECT origin, date_diff('minute', date_part + to_hours(hour_part) + to_minutes(minute_part), two_hour) AS age,
        CASE WHEN weather_station IS NULL THEN 'no_station' WHEN two_hour IS NULL THEN 'no_time'
            WHEN obs_id IS NULL THEN 'no_report' ELSE 'matched' END AS outcome
    FROM flights_with_weather
)
SELECT origin, count(*) AS flights, count(*) FILTER (outcome = 'no_station') AS no_station,
    count(*) FILTER (outcome = 'no_time') AS no_time, count(*) FILTER (outcome = 'no_report') AS no_report,
    count(*) FILTER (outcome = 'matched') AS "matched", avg(age) AS mean_age_minutes, max(age) AS max_age_minutes
FROM classed
GROUP BY origin
