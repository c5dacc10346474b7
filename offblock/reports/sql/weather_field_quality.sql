-- For each station and weather value, the reports by why the value is or is not usable.
SELECT station, field, count(*) FILTER (verdict = 'absent') AS absent,
    count(*) FILTER (verdict = 'marked_missing') AS marked_missing,
    count(*) FILTER (verdict = 'bad_quality') AS bad_quality,
    count(*) FILTER (verdict = 'not_numeric') AS not_numeric, count(*) FILTER (verdict = 'usable') AS usable
FROM weather JOIN weather_readings USING (obs_id)
GROUP BY station, field
