-- What the published tables hold in each year, with train and validation taken together.
SELECT dataset, year, count(*) AS row_count, count(DISTINCT flight_id) AS distinct_flights,
    count(*) FILTER (dep_del15 = 1) AS late_rows, count(tmp_temp) AS rows_with_temperature
FROM (
    SELECT 'flights_with_weather' AS dataset, year, flight_id, dep_del15, tmp_temp FROM flights_with_weather
    UNION ALL
    SELECT if(year = '2019', 'test', 'train_validation'), year, flight_id, dep_del15, tmp_temp FROM model_table
)
GROUP BY dataset, year
