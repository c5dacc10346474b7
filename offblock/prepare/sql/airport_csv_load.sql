-- The well-formed lines of the airport export, typed. Header lines fail the test for whole numbers.
WITH split AS (
    SELECT line_no, [
        nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
        FOR raw IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1)
    ] AS f
    FROM airport_lines
    WHERE regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*)){10}')
), typed AS (
    SELECT f, line_no, try_cast(f[1] AS BIGINT) AS airport_seq_id, try_cast(f[2] AS BIGINT) AS airport_id,
        f[3] AS airport, f[4] AS display_airport_name, f[5] AS display_airport_city_name_full,
        f[6] AS airport_country_code_iso, f[7] AS airport_state_code, try_cast(f[8] AS DOUBLE) AS latitude,
        try_cast(f[9] AS DOUBLE) AS longitude, try_cast(f[10] AS INTEGER) AS airport_is_latest
    FROM split
)
SELECT * EXCLUDE (f)
FROM typed
WHERE airport_seq_id IS NOT NULL AND regexp_full_match(f[1], '[+-]?\d+')
    AND airport_id IS NOT NULL AND regexp_full_match(f[2], '[+-]?\d+')
    AND airport IS NOT NULL
    AND (f[8] IS NULL OR isfinite(latitude) AND regexp_full_match(f[8], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
    AND (f[9] IS NULL OR isfinite(longitude) AND regexp_full_match(f[9], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
    AND (f[10] IS NULL OR airport_is_latest IS NOT NULL AND regexp_full_match(f[10], '[+-]?\d+'))
