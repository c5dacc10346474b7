-- The newest US record of every airport code that has flights.
SELECT *
FROM airports
WHERE airport_country_code_iso = 'US' AND airport IN (SELECT origin FROM flights UNION SELECT dest FROM flights)
QUALIFY row_number() OVER (PARTITION BY airport ORDER BY airport_seq_id DESC) = 1
