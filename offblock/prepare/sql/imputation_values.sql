-- The mean, the lower median and the fill value of each weather measure over the flights.
WITH methods AS (
    SELECT unnest(['altimeter_set', 'dew_temp', 'slp_pressure', 'tmp_temp']) AS feature, 'mean' AS fill_method
    UNION ALL
    SELECT unnest(['cloud_base_height', 'cloud_coverage', 'precipitation', 'snow', 'vis_distance', 'wnd_speed']),
        'median'
)
SELECT feature, fill_method, count(reading) AS value_count, avg(reading) AS mean_value,
    list(reading ORDER BY reading NULLS LAST)[(count(reading) + 1) // 2] AS median_value,
    CASE fill_method WHEN 'mean' THEN trunc(mean_value)::INTEGER ELSE median_value END AS fill_value
FROM methods LEFT JOIN flight_measures USING (feature)
GROUP BY feature, fill_method
