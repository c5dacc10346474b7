-- The labelled flown flights of each year.
SELECT year, count(dep_del15) AS labelled_flights FROM flown_flights GROUP BY year ORDER BY year
