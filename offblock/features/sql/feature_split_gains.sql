-- The largest fall in Gini impurity that one split on each feature gives outside 2019.
WITH examples AS (
    SELECT * FROM model_table WHERE year <> '2019'
), counted AS (
    SELECT feature, avg(dep_del15) AS place, count(*) AS flights, sum(dep_del15) AS late
    FROM examples
    UNPIVOT INCLUDE NULLS (category FOR feature IN (
        year, quarter, month, day_of_month, day_of_week, op_unique_carrier, op_carrier_fl_num, origin, dest,
        crs_dep_time_hour, crs_arr_time_hour, pr_arr_del15
    ))
    GROUP BY feature, category
    UNION ALL
    SELECT feature, reading, count(*), sum(dep_del15)
    FROM examples
    UNPIVOT INCLUDE NULLS (reading FOR feature IN (
        distance, wnd_speed, vis_distance, tmp_temp, dew_temp, slp_pressure, precipitation, snow, cloud_coverage,
        cloud_base_height, altimeter_set
    ))
    GROUP BY feature, reading
), sides AS (
    SELECT feature, sum(flights) OVER so_far AS n_left, sum(late) OVER so_far AS late_left,
        sum(flights) OVER (PARTITION BY feature) AS n, sum(late) OVER (PARTITION BY feature) AS late_all
    FROM counted
    WINDOW so_far AS (PARTITION BY feature ORDER BY place NULLS FIRST)
), shares AS (
    SELECT *, late_all / n AS p, late_left / n_left AS p_left, (late_all - late_left) / nullif(n - n_left, 0) AS p_right
    FROM sides
), listed AS (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (flight_id, dep_del15))) FROM examples)
    ON COLUMNS(*) INTO NAME feature VALUE present
)
SELECT feature, count(n) AS distinct_values,
    coalesce(
        max(2 * p * (1 - p) - (n_left * 2 * p_left * (1 - p_left) + (n - n_left) * 2 * p_right * (1 - p_right)) / n), 0
    ) AS gain
FROM listed LEFT JOIN shares USING (feature)
GROUP BY feature
