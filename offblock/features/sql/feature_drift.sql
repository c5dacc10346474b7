-- The population stability index of each feature between 2019 and the years before, with numbers cut at deciles.
WITH cells AS (
    SELECT is_new, feature, value, feature IN (
        'distance', 'wnd_speed', 'vis_distance', 'tmp_temp', 'dew_temp', 'slp_pressure', 'precipitation', 'snow',
        'cloud_coverage', 'cloud_base_height', 'altimeter_set'
    ) AND value IS NOT NULL AS is_number
    FROM (SELECT year = '2019' AS is_new, COLUMNS(* EXCLUDE (flight_id, dep_del15))::VARCHAR FROM model_table)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE is_new)))
), cuts AS (
    SELECT feature, [ordered[(k * len(ordered) + 9) // 10] FOR k IN range(1, 10)] AS points
    FROM (
        SELECT feature, list_sort(list(value::BIGINT)) AS ordered FROM cells WHERE is_number AND NOT is_new GROUP BY 1
    )
), bins AS (
    SELECT feature, count(*) FILTER (NOT is_new) AS earlier, count(*) FILTER (is_new) AS later
    FROM (
        SELECT *, coalesce(len([cut FOR cut IN points IF cut < try_cast(value AS BIGINT)]), 0) AS decile
        FROM cells LEFT JOIN cuts USING (feature)
    )
    GROUP BY feature, IF(is_number, decile::VARCHAR, value)
), shares AS (
    SELECT *, greatest(earlier / sum(earlier) OVER whole, 0.0001) AS p,
        greatest(later / sum(later) OVER whole, 0.0001) AS q
    FROM bins
    WINDOW whole AS (PARTITION BY feature)
    QUALIFY sum(earlier) OVER whole > 0 AND sum(later) OVER whole > 0
)
SELECT feature, count(*) AS bins, sum((q - p) * ln(q / p)) AS stability_index,
    sum(IF(earlier = 0, later, 0))::BIGINT AS unseen_rows
FROM shares
GROUP BY feature
