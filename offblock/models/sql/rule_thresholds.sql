-- For each year and distinct score, the late and on-time flights that reach it.
WITH tied AS (
    SELECT year, score AS threshold, count(*) FILTER (is_late) AS late, count(*) FILTER (NOT is_late) AS on_time
    FROM rule_predictions
    GROUP BY ALL
)
SELECT year, threshold, (sum(late) OVER reaching)::BIGINT AS tp, (sum(on_time) OVER reaching)::BIGINT AS fp,
    (sum(late) OVER whole)::BIGINT AS positives, (sum(on_time) OVER whole)::BIGINT AS negatives
FROM tied
WINDOW whole AS (PARTITION BY year), reaching AS (PARTITION BY year ORDER BY threshold DESC)
