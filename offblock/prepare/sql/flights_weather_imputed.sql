-- Every flight's ten weather measures with their gaps filled.
SELECT flight_id,
    coalesce(wnd_speed, (SELECT fill_value FROM imputation_values WHERE feature = 'wnd_speed'))
        AS wnd_speed,
    coalesce(vis_distance, (SELECT fill_value FROM imputation_values WHERE feature = 'vis_distance'))
        AS vis_distance,
    coalesce(tmp_temp, (SELECT fill_value FROM imputation_values WHERE feature = 'tmp_temp'))
        AS tmp_temp,
    coalesce(dew_temp, (SELECT fill_value FROM imputation_values WHERE feature = 'dew_temp'))
        AS dew_temp,
    coalesce(slp_pressure, (SELECT fill_value FROM imputation_values WHERE feature = 'slp_pressure'))
        AS slp_pressure,
    coalesce(precipitation, (SELECT fill_value FROM imputation_values WHERE feature = 'precipitation'))
        AS precipitation,
    coalesce(snow, (SELECT fill_value FROM imputation_values WHERE feature = 'snow'))
        AS snow,
    coalesce(cloud_coverage, (SELECT fill_value FROM imputation_values WHERE feature = 'cloud_coverage'))
        AS cloud_coverage,
    coalesce(cloud_base_height, (SELECT fill_value FROM imputation_values WHERE feature = 'cloud_base_height'))
        AS cloud_base_height,
    coalesce(altimeter_set, (SELECT fill_value FROM imputation_values WHERE feature = 'altimeter_set'))
        AS altimeter_set
FROM flights_with_weather
