-- Thirty bins of equal width between the extremes of each whole-number feature.
WITH readings AS (
    SELECT feature, reading::BIGINT AS reading, min(reading) OVER (PARTITION BY feature) AS min_value,
        max(reading) OVER (PARTITION BY feature) AS max_value
    FROM flights_with_weather
    UNPIVOT (reading FOR feature IN (
        crs_dep_time, crs_arr_time, crs_dep_time_hour, crs_arr_time_hour, dep_time_hour, arr_time_hour, hour_part,
        minute_part, wnd_speed, vis_distance, tmp_temp, dew_temp, slp_pressure, precipitation, snow, cloud_coverage,
        cloud_base_height, altimeter_set
    ))
), binned AS (
    SELECT feature, reading,
        CASE WHEN min_value = max_value THEN 15 WHEN reading = max_value THEN 29
            ELSE 30 * (reading - min_value) // (max_value::BIGINT - min_value) END AS bin_no
    FROM readings
), bins AS (
    SELECT *, unnest(range(30))::INTEGER AS bin_no FROM (SELECT DISTINCT feature, min_value, max_value FROM readings)
)
SELECT feature, bins.bin_no, min_value, max_value, count(reading) AS flights
FROM bins LEFT JOIN binned USING (feature, bin_no)
GROUP BY ALL
