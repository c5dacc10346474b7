-- The confusion counts and rates of the previous-leg rule in 2019, per carrier and overall.
SELECT carrier, count(*) FILTER (is_late AND is_flagged) AS tp, count(*) FILTER (NOT is_late AND is_flagged) AS fp,
    count(*) FILTER (NOT is_late AND NOT is_flagged) AS tn, count(*) FILTER (is_late AND NOT is_flagged) AS fn,
    tp / nullif(tp + fn, 0) AS tpr, fn / nullif(tp + fn, 0) AS fnr, fp / nullif(fp + tn, 0) AS fpr,
    tn / nullif(fp + tn, 0) AS tnr, tp / nullif(tp + fp, 0) AS precision_rate
FROM rule_predictions
WHERE year = 2019
GROUP BY ROLLUP (carrier)
