-- Every US routine report, decoded, once.
SELECT DISTINCT * FROM weather_decode WHERE obs_id IN (SELECT obs_id FROM weather_us_reports)
