-- One row per raw flight record and rule that it breaks.
WITH us AS (SELECT airport FROM airports WHERE airport_country_code_iso = 'US'), checked AS (
    SELECT flight_id,
        day IS NULL AS bad_date,
        crs_dep_time IS NULL OR crs_dep_time NOT BETWEEN 0 AND 2359 OR crs_dep_time % 100 > 59 AS bad_dep_time,
        crs_arr_time IS NULL OR crs_arr_time NOT BETWEEN 0 AND 2359 OR crs_arr_time % 100 > 59 AS bad_arr_time,
        cancelled IS NULL OR diverted IS NULL AS unknown_status,
        coalesce(tail_num, '') = '' AS missing_tail,
        cancelled = 0 AND diverted = 0 AND dep_del15 IS NULL AS missing_label,
        dep_del15 = 1 AND dep_delay_new < 15 OR dep_del15 = 0 AND dep_delay_new >= 15 AS label_conflict,
        origin NOT IN (FROM us) AS unknown_origin,
        dest NOT IN (FROM us) AS unknown_dest
    FROM scheduled_flights
)
SELECT flight_id, rule_name
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (flight_id)) INTO NAME rule_name VALUE is_broken)
WHERE is_broken
