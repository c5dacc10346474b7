-- Every raw flight record with its valid date and scheduled wall-clock times.
SELECT *,
    CASE WHEN regexp_full_match(fl_date, '\d{4}-\d\d-\d\d') AND fl_date >= '0001'
        THEN try_cast(fl_date AS DATE) END AS day,
    CASE WHEN crs_dep_time BETWEEN 0 AND 2359 AND crs_dep_time % 100 < 60
        THEN day + to_hours(crs_dep_time // 100) + to_minutes(crs_dep_time % 100) END AS departure,
    CASE WHEN crs_arr_time BETWEEN 0 AND 2359 AND crs_arr_time % 100 < 60
        THEN day + to_hours(crs_arr_time // 100) + to_minutes(crs_arr_time % 100) END AS arrival
FROM flights
