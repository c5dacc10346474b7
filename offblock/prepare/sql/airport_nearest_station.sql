-- Every served US airport with the station position nearest to it in plain degrees.
SELECT a.airport, a.latitude, a.longitude, nearest.station AS weather_station_id,
    sqrt(nearest.squared) AS distance_degrees
FROM airports_clean AS a
LEFT JOIN LATERAL (
    SELECT s.station,
        (a.latitude - s.latitude) * (a.latitude - s.latitude)
            + (a.longitude - s.longitude) * (a.longitude - s.longitude) AS squared
    FROM weather_stations AS s
    WHERE squared IS NOT NULL
    ORDER BY squared, s.station
    LIMIT 1
) AS nearest ON true
