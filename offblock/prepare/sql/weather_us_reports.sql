-- The routine aviation reports of US stations.
SELECT obs_id, station, date, latitude, longitude, name, report_type, call_sign,
    wnd, cig, vis, tmp, dew, slp, aa1, aj1, at1, ga1, ia1, ma1
FROM weather
WHERE ends_with(name, 'US') AND contains(report_type, 'FM-15')
