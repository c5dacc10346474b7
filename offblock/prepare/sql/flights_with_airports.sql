-- The clean flights with the coordinates of both ends and the origin's weather station.
SELECT f.*, o.latitude AS origin_latitude, o.longitude AS origin_longitude, o.weather_station_id AS weather_station,
    d.latitude AS destination_latitude, d.longitude AS destination_longitude
FROM flights_clean AS f
LEFT JOIN airport_nearest_station AS o ON o.airport = f.origin
LEFT JOIN airport_nearest_station AS d ON d.airport = f.dest
