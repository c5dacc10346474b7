-- When each flight's previous leg really landed, and its outcome if that was two hours before departure.
SELECT leg.flight_id, earlier.flight_id AS previous_flight_id,
    earlier.arrival + to_days((earlier.arrival < earlier.departure)::INTEGER)
        + to_minutes(trunc(earlier.arr_delay_new)::BIGINT) AS previous_arrival,
    coalesce(previous_arrival <= leg.departure - INTERVAL 2 HOUR, false) AS is_known,
    CASE WHEN is_known THEN leg.pr_arr_del15 END AS known_arr_del15
FROM linked_flights AS leg
LEFT JOIN flown_flights AS earlier ON earlier.flight_id = leg.previous_flight_id AND earlier.tail_num <> ''
