-- Departure delays of each carrier by whether the aircraft's previous leg arrived late.
SELECT op_unique_carrier AS carrier, pr_arr_del15, count(*) AS flights, avg(dep_del15) AS dep_late_rate,
    avg(dep_delay_new) AS mean_delay_minutes
FROM linked_flights
GROUP BY ALL
