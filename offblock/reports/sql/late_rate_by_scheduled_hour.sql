-- Late departures by departure hour next to late arrivals by arrival hour, both rounded half up.
WITH departures AS (
    SELECT round(crs_dep_time / 100)::INTEGER AS scheduled_hour, avg(dep_del15) AS dep_late_rate
    FROM flown_flights
    GROUP BY ALL
), arrivals AS (
    SELECT round(crs_arr_time / 100)::INTEGER AS scheduled_hour, avg(arr_del15) AS arr_late_rate
    FROM flown_flights
    GROUP BY ALL
)
SELECT * FROM departures JOIN arrivals USING (scheduled_hour) ORDER BY scheduled_hour
