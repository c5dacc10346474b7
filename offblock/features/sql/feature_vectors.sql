-- Every labelled flight as the numbers of eight categories, followed by four numeric features.
WITH cells AS (
    SELECT flight_id, unnest(range(8)) AS place,
        unnest([
            'pr_arr_del15', 'crs_dep_time_hour', 'op_unique_carrier', 'origin', 'crs_arr_time_hour', 'dest', 'month',
            'day_of_week'
        ]) AS feature,
        unnest([
            pr_arr_del15, crs_dep_time_hour, op_unique_carrier, origin, crs_arr_time_hour, dest, month, day_of_week
        ]) AS category
    FROM model_table
), numbered AS (
    SELECT flight_id, list(coalesce(known.category_no, extra.category_no)::DOUBLE ORDER BY place) AS numbers
    FROM cells
    LEFT JOIN category_index AS known USING (feature, category)
    JOIN category_index AS extra ON extra.feature = cells.feature AND extra.category IS NULL
    GROUP BY flight_id
)
SELECT flight_id,
    numbers || [coalesce(x, 0)::DOUBLE FOR x IN [distance, dew_temp, precipitation, tmp_temp]] AS features,
    dep_del15 AS label
FROM model_table JOIN numbered USING (flight_id)
