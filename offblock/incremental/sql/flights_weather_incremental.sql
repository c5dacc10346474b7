-- Whatever the loads, the table ends up as the join of all flights and reports.
SELECT flight_id, fl_date, origin, pr_arr_del15, weather_station, two_hour, obs_id,
    wnd_speed, vis_distance, tmp_temp, dew_temp, slp_pressure, precipitation, snow, cloud_coverage,
    cloud_base_height, altimeter_set
FROM flights_with_weather
