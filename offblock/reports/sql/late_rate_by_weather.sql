-- Departure delays by precipitation, frost and visibility at the cutoff.
SELECT precipitation > 0 AS is_wet, tmp_temp <= 0 AS is_freezing, vis_distance < 4828 AS is_low_visibility,
    count(*) AS flights, avg(dep_del15) AS dep_late_rate, avg(dep_delay_new) AS mean_delay_minutes
FROM flights_with_weather
GROUP BY ALL
