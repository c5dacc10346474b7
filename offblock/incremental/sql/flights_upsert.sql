-- Each flight's newest record and its number of records.
SELECT flight_id, fl_date, op_unique_carrier, op_carrier_fl_num, origin, crs_dep_time, dest, tail_num, cancelled,
    diverted, dep_delay_new, dep_del15, arr_delay_new, arr_del15, count(*) OVER flight AS versions
FROM flights
WINDOW flight AS (PARTITION BY fl_date, op_unique_carrier, op_carrier_fl_num, origin, crs_dep_time)
QUALIFY flight_id = max(flight_id) OVER flight
