-- The flown records, each with the record of its aircraft's preceding leg.
SELECT *, lag(flight_id) OVER legs AS previous_flight_id, (lag(arr_del15) OVER legs)::INTEGER AS pr_arr_del15,
    lag(arr_delay_new) OVER legs AS previous_delay
FROM flown_flights
WINDOW legs AS (PARTITION BY tail_num ORDER BY departure NULLS FIRST, flight_id)
