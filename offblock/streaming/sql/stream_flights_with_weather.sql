-- Each flown flight with its origin's last report of the three hours up to its cutoff.
SELECT flight_id, weather_station, two_hour, obs_id, tmp_temp, dew_temp, precipitation
FROM (SELECT *, crs_dep_timestamp - INTERVAL 2 HOUR AS two_hour FROM flights_with_airports)
LEFT JOIN timed_reports ON station = weather_station AND report_time BETWEEN two_hour - INTERVAL 3 HOUR AND two_hour
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY report_time DESC, date DESC, obs_id DESC) = 1
