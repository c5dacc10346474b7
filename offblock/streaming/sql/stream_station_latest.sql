-- Each station's newest US routine report.
SELECT station, * EXCLUDE (station)
FROM stream_weather_decode
QUALIFY row_number() OVER (PARTITION BY station ORDER BY date DESC, obs_id DESC) = 1
