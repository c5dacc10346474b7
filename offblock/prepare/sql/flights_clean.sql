-- The flown records, typed, with scheduled hours and times and the outcome of the previous leg.
SELECT flight_id, year::VARCHAR AS year, quarter::VARCHAR AS quarter, month::VARCHAR AS month,
    day_of_month::VARCHAR AS day_of_month, day_of_week::VARCHAR AS day_of_week, day AS fl_date,
    op_unique_carrier, tail_num, op_carrier || '_' || op_carrier_fl_num AS op_carrier_fl_num,
    origin, origin_city_name, origin_state_abr, dest, dest_city_name, dest_state_abr,
    crs_dep_time, round(crs_dep_time / 100)::INTEGER AS crs_dep_time_hour,
    try_cast(regexp_extract(dep_time_blk, '^\d\d') AS INTEGER) AS dep_time_hour, dep_delay_new, dep_time_blk,
    crs_arr_time, round(crs_arr_time / 100)::INTEGER AS crs_arr_time_hour,
    try_cast(regexp_extract(arr_time_blk, '^\d\d') AS INTEGER) AS arr_time_hour, arr_delay_new, arr_time_blk,
    distance, distance_group::VARCHAR AS distance_group, dep_del15::INTEGER AS dep_del15,
    arr_del15::INTEGER AS arr_del15, origin_airport_id, dest_airport_id,
    departure AS crs_dep_timestamp, arrival AS crs_arr_timestamp, pr_arr_del15
FROM linked_flights
