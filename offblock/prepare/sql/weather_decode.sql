-- Every report with its thirteen values, unusable ones as null.
WITH decoded AS (
    SELECT obs_id,
        max(CASE field WHEN 'wnd_speed' THEN reading END)::INTEGER AS wnd_speed,
        max(CASE field WHEN 'cig_cavoc' THEN reading END) AS cig_cavoc,
        max(CASE field WHEN 'vis_distance' THEN reading END)::INTEGER AS vis_distance,
        max(CASE field WHEN 'tmp_temp' THEN reading END)::INTEGER AS tmp_temp,
        max(CASE field WHEN 'dew_temp' THEN reading END)::INTEGER AS dew_temp,
        max(CASE field WHEN 'slp_pressure' THEN reading END)::INTEGER AS slp_pressure,
        max(CASE field WHEN 'precipitation' THEN reading END)::INTEGER AS precipitation,
        max(CASE field WHEN 'snow' THEN reading END)::INTEGER AS snow,
        max(CASE field WHEN 'weather_observation' THEN reading END) AS weather_observation,
        max(CASE field WHEN 'cloud_coverage' THEN reading END)::INTEGER AS cloud_coverage,
        max(CASE field WHEN 'cloud_base_height' THEN reading END)::INTEGER AS cloud_base_height,
        max(CASE field WHEN 'ground_surface' THEN reading END) AS ground_surface,
        max(CASE field WHEN 'altimeter_set' THEN reading END)::INTEGER AS altimeter_set
    FROM weather_readings
    WHERE verdict = 'usable'
    GROUP BY obs_id
)
SELECT obs_id, station, date, decoded.* EXCLUDE (obs_id) FROM weather LEFT JOIN decoded USING (obs_id)
