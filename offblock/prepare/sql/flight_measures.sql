-- One row per flight and weather measure, nulls included.
SELECT flight_id, feature, reading
FROM flights_with_weather
UNPIVOT INCLUDE NULLS (reading FOR feature IN (
    wnd_speed, vis_distance, tmp_temp, dew_temp, slp_pressure, precipitation, snow, cloud_coverage,
    cloud_base_height, altimeter_set
))
