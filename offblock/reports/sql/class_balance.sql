-- The flown flights per departure label.
SELECT dep_del15::INTEGER AS dep_del15, count(*) AS flights, count(dep_del15) AS labelled_flights
FROM flown_flights
GROUP BY 1
ORDER BY 1 DESC NULLS LAST
