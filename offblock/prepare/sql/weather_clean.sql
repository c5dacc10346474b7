-- The routine reports of airport stations, decoded and with their local time.
SELECT obs_id, r.station, r.date, latitude, longitude, name, report_type, t.call_sign,
    d.* EXCLUDE (obs_id, station, date), date_part, hour_part, minute_part
FROM weather_us_reports AS r
JOIN (SELECT DISTINCT * FROM weather_decode) AS d USING (obs_id)
JOIN (SELECT DISTINCT * FROM weather_local_time) AS t USING (obs_id)
WHERE r.station IN (SELECT weather_station_id FROM airport_nearest_station)
