-- Every station position with the first zone outline that a ray going east leaves an odd number of times.
WITH places AS (
    SELECT station, latitude, longitude, count(*) AS reports FROM weather GROUP BY ALL
), edges AS (
    SELECT polygon_id, tzid, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM zone_polygons
), holders AS (
    SELECT station, latitude, longitude, polygon_id, tzid
    FROM places
    JOIN edges ON latitude >= least(a.latitude, b.latitude) AND latitude < greatest(a.latitude, b.latitude)
    WHERE longitude < a.longitude + (b.longitude - a.longitude) * (latitude - a.latitude) / (b.latitude - a.latitude)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT station, latitude, longitude, arg_min(tzid, polygon_id) AS tzid, reports
FROM places LEFT JOIN holders USING (station, latitude, longitude)
GROUP BY ALL
