-- Every report's time on the wall clock of its position.
WITH converted AS (
    SELECT obs_id, station, date, trim(call_sign, ' ') AS call_sign, tzid,
        timezone(known.name, timezone('UTC', date)) AS wall_clock
    FROM weather
    LEFT JOIN station_time_zones USING (station, latitude, longitude)
    LEFT JOIN pg_timezone_names() AS known ON known.name = tzid
)
SELECT * EXCLUDE (wall_clock), wall_clock::DATE AS date_part, hour(wall_clock)::INTEGER AS hour_part,
    minute(wall_clock)::INTEGER AS minute_part
FROM converted
