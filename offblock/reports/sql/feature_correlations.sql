-- Pearson's coefficient of every two of fifteen columns, over the flights that have both.
WITH listed AS (
    SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS place
    FROM (SELECT [
        'crs_dep_time_hour', 'dep_delay_new', 'crs_arr_time_hour', 'arr_delay_new', 'distance', 'wnd_speed',
        'vis_distance', 'tmp_temp', 'dew_temp', 'slp_pressure', 'precipitation', 'snow', 'cloud_coverage',
        'cloud_base_height', 'altimeter_set'
    ] AS names)
), readings AS (
    SELECT flight_id, feature, reading
    FROM flights_with_weather
    UNPIVOT (reading FOR feature IN (
        crs_dep_time_hour, dep_delay_new, crs_arr_time_hour, arr_delay_new, distance, wnd_speed, vis_distance,
        tmp_temp, dew_temp, slp_pressure, precipitation, snow, cloud_coverage, cloud_base_height, altimeter_set
    ))
), measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS pairs,
        CASE WHEN min(a.reading) < max(a.reading) AND min(b.reading) < max(b.reading)
            THEN corr(a.reading, b.reading) END AS correlation
    FROM readings AS a JOIN readings AS b USING (flight_id)
    GROUP BY ALL
)
SELECT feature_a, feature_b, coalesce(pairs, 0) AS pair_count, correlation
FROM (SELECT a.feature AS feature_a, b.feature AS feature_b FROM listed AS a JOIN listed AS b ON a.place > b.place)
LEFT JOIN measured USING (feature_a, feature_b)
