-- Each flown flight's preceding leg and whether that arrived late.
SELECT flight_id, tail_num, departure AS crs_dep_timestamp, previous_flight_id, pr_arr_del15 FROM linked_flights
