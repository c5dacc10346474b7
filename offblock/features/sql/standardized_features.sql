-- The eleven numeric features as standard scores, by their mean and sample deviation outside 2019.
WITH scores AS (
    SELECT flight_id, feature,
        coalesce(
            (reading - avg(reading) FILTER (year <> '2019') OVER (PARTITION BY feature))
                / nullif(stddev_samp(reading) FILTER (year <> '2019') OVER (PARTITION BY feature), 0),
            0
        ) AS score
    FROM model_table
    UNPIVOT INCLUDE NULLS (reading FOR feature IN (
        distance, wnd_speed, vis_distance, tmp_temp, dew_temp, slp_pressure, precipitation, snow, cloud_coverage,
        cloud_base_height, altimeter_set
    ))
)
SELECT flight_id,
    max(score) FILTER (feature = 'cloud_base_height') AS cloud_base_height,
    max(score) FILTER (feature = 'altimeter_set') AS altimeter_set,
    max(score) FILTER (feature = 'precipitation') AS precipitation,
    max(score) FILTER (feature = 'snow') AS snow,
    max(score) FILTER (feature = 'slp_pressure') AS slp_pressure,
    max(score) FILTER (feature = 'tmp_temp') AS tmp_temp,
    max(score) FILTER (feature = 'dew_temp') AS dew_temp,
    max(score) FILTER (feature = 'distance') AS distance,
    max(score) FILTER (feature = 'cloud_coverage') AS cloud_coverage,
    max(score) FILTER (feature = 'vis_distance') AS vis_distance,
    max(score) FILTER (feature = 'wnd_speed') AS wnd_speed
FROM scores
GROUP BY flight_id
