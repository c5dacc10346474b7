-- Flights and late rates for every value of ten dimensions.
WITH described AS (
    SELECT dep_del15, arr_del15, year::VARCHAR AS year, quarter::VARCHAR AS quarter, month::VARCHAR AS month,
        day_of_week::VARCHAR AS day_of_week, op_unique_carrier, origin, dest, distance_group::VARCHAR AS distance_group,
        round(crs_elapsed_time / 60)::BIGINT::VARCHAR AS elapsed_hours, 'all' AS "all"
    FROM flown_flights
)
SELECT dimension, dimension_value, count(*) AS flights, avg(dep_del15) AS dep_late_rate, avg(arr_del15) AS arr_late_rate
FROM described UNPIVOT INCLUDE NULLS (dimension_value FOR dimension IN (COLUMNS(* EXCLUDE (dep_del15, arr_del15))))
GROUP BY ALL
