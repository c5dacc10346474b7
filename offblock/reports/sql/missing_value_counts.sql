-- The flights that lack each weather measure, before and after filling.
SELECT feature, count(flight_id) AS flights, count(flight_id) - count(reading) AS missing_before,
    count(flight_id) - count(coalesce(reading, fill_value)) AS missing_after
FROM imputation_values LEFT JOIN flight_measures USING (feature)
GROUP BY feature
