-- The labelled flights with twelve categories and eleven numbers.
SELECT flight_id, year, quarter, month, day_of_month, day_of_week, op_unique_carrier, op_carrier_fl_num, origin, dest,
    crs_dep_time_hour::VARCHAR AS crs_dep_time_hour, crs_arr_time_hour::VARCHAR AS crs_arr_time_hour,
    pr_arr_del15::VARCHAR AS pr_arr_del15, try_cast(trunc(distance) AS INTEGER) AS distance,
    filled.* EXCLUDE (flight_id), dep_del15
FROM flights_clean JOIN flights_weather_imputed AS filled USING (flight_id)
WHERE dep_del15 IS NOT NULL
