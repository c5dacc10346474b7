-- The values of each categorical feature and of the label, numbered by their frequency outside 2019.
WITH examples AS (
    SELECT year, quarter, month, day_of_month, day_of_week, op_unique_carrier, op_carrier_fl_num, origin, dest,
        crs_dep_time_hour::VARCHAR AS crs_dep_time_hour, crs_arr_time_hour::VARCHAR AS crs_arr_time_hour,
        pr_arr_del15::VARCHAR AS pr_arr_del15, dep_del15::VARCHAR AS dep_del15
    FROM flights_clean
    WHERE dep_del15 IS NOT NULL AND year <> '2019'
), counted AS (
    SELECT feature, category, count(*) AS frequency
    FROM examples UNPIVOT (category FOR feature IN (COLUMNS(*)))
    GROUP BY ALL
), filled AS (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (dep_del15))) FROM examples) ON COLUMNS(*) INTO NAME feature VALUE present
)
SELECT feature, category,
    (row_number() OVER (PARTITION BY feature ORDER BY frequency DESC, category) - 1)::INTEGER AS category_no, frequency
FROM counted
UNION ALL
SELECT feature, NULL, count(category)::INTEGER, (SELECT count(*) FROM examples) - present
FROM filled LEFT JOIN counted USING (feature)
GROUP BY feature, present
