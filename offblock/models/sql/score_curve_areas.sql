-- Each year's areas under the ROC and the precision-recall curve, as sums of trapezoids.
WITH points AS (
    SELECT *, tp / nullif(positives, 0) AS recall, fp / nullif(negatives, 0) AS fpr, tp / (tp + fp) AS hit_share
    FROM rule_thresholds
), strips AS (
    SELECT year, positives, negatives,
        (fpr - lag(fpr, 1, 0) OVER falling) * (recall + lag(recall, 1, 0) OVER falling) / 2 AS under_roc,
        (recall - lag(recall, 1, 0) OVER falling)
            * (hit_share + lag(hit_share, 1, hit_share) OVER falling) / 2 AS under_pr
    FROM points
    WINDOW falling AS (PARTITION BY year ORDER BY threshold DESC)
)
SELECT year, positives, negatives, sum(under_roc) AS area_roc, sum(under_pr) AS area_pr FROM strips GROUP BY ALL
