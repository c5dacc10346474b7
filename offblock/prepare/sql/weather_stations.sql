-- Every call sign and position of every US aviation weather station.
SELECT DISTINCT station, call_sign, latitude, longitude FROM weather_us_reports
