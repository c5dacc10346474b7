-- The type, the rows and the nulls of every column of the three main sources.
WITH nulls AS (
    UNPIVOT (SELECT 'flights' AS source_table, count(*) AS row_count, count(COLUMNS(*)) FROM flights)
    ON COLUMNS(* EXCLUDE (source_table, row_count)) INTO NAME column_name VALUE present
    UNION ALL
    UNPIVOT (SELECT 'weather' AS source_table, count(*) AS row_count, count(COLUMNS(*)) FROM weather)
    ON COLUMNS(* EXCLUDE (source_table, row_count)) INTO NAME column_name VALUE present
    UNION ALL
    UNPIVOT (SELECT 'airports' AS source_table, count(*) AS row_count, count(COLUMNS(*)) FROM airports)
    ON COLUMNS(* EXCLUDE (source_table, row_count)) INTO NAME column_name VALUE present
), types AS (
    SELECT 'flights' AS source_table, column_name, column_type FROM (DESCRIBE flights)
    UNION ALL SELECT 'weather', column_name, column_type FROM (DESCRIBE weather)
    UNION ALL SELECT 'airports', column_name, column_type FROM (DESCRIBE airports)
)
SELECT source_table, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(column_type) END AS data_type,
    row_count, row_count - present AS null_count
FROM nulls JOIN types USING (source_table, column_name)
