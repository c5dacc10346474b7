-- Late departures by departure block next to late arrivals by arrival block.
SELECT *
FROM (SELECT dep_time_blk AS time_block, avg(dep_del15) AS dep_late_rate FROM flown_flights GROUP BY ALL)
JOIN (SELECT arr_time_blk AS time_block, avg(arr_del15) AS arr_late_rate FROM flown_flights GROUP BY ALL)
    USING (time_block)
ORDER BY time_block
