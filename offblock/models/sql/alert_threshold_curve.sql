-- The caught delays and false alarms in 2019 at every threshold on the previous leg's delay.
SELECT threshold, tp, fp, tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr,
    tp / (tp + fp) AS precision_rate
FROM rule_thresholds
WHERE year = 2019
