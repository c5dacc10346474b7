-- The confusion matrix of the previous-leg rule in 2019.
SELECT actual, count(*) FILTER (is_flagged) AS predicted_delay, count(*) FILTER (NOT is_flagged) AS predicted_on_time
FROM (VALUES ('delay', true), ('on_time', false)) AS outcomes(actual, is_late)
LEFT JOIN (SELECT * FROM rule_predictions WHERE year = 2019) USING (is_late)
GROUP BY actual
