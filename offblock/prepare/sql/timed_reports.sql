-- The distinct clean reports that have a local time, with that time and the time of the station's next report.
SELECT *, lead(report_time) OVER (PARTITION BY station ORDER BY report_time, date, obs_id) AS next_time
FROM (SELECT DISTINCT *, date_part + to_hours(hour_part) + to_minutes(minute_part) AS report_time FROM weather_clean)
WHERE report_time IS NOT NULL
