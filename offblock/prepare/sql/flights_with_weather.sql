-- Every flight with the report whose span, up to the next report, holds the time two hours before departure.
SELECT f.*, r.* EXCLUDE (station, latitude, longitude, name, report_type, call_sign, report_time, next_time)
FROM (SELECT *, crs_dep_timestamp - INTERVAL 2 HOUR AS two_hour FROM flights_with_airports) AS f
LEFT JOIN timed_reports AS r
    ON r.station = f.weather_station AND r.report_time <= f.two_hour AND f.two_hour < r.next_time
