-- Every flight with the latest report at or before its cutoff, a station's last included.
SELECT flight_id, weather_station, two_hour, obs_id, report_time,
    date_diff('minute', report_time, two_hour) AS age_minutes,
    wnd_speed, vis_distance, tmp_temp, dew_temp, slp_pressure, precipitation, snow, cloud_coverage,
    cloud_base_height, altimeter_set
FROM (SELECT *, crs_dep_timestamp - INTERVAL 2 HOUR AS two_hour FROM flights_with_airports)
LEFT JOIN timed_reports
    ON station = weather_station AND report_time <= two_hour AND two_hour < coalesce(next_time, 'infinity')
