-- The labelled flights with what the previous-leg rule says about them, and that leg's delay as a score.
SELECT year, op_unique_carrier AS carrier, dep_del15 = 1 AS is_late, coalesce(pr_arr_del15 = 1, false) AS is_flagged,
    coalesce(previous_delay, 0) AS score
FROM linked_flights
WHERE dep_del15 IS NOT NULL
