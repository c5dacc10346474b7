-- The airport master table after the export is applied, with what happened to each record.
WITH delivered AS (
    SELECT * EXCLUDE (line_no) FROM airport_csv_load QUALIFY line_no = max(line_no) OVER (PARTITION BY airport_seq_id)
), changes AS (
    SELECT * FROM delivered EXCEPT SELECT * FROM airports
)
SELECT *,
    CASE WHEN airport_seq_id IN (SELECT airport_seq_id FROM airports) THEN 'updated' ELSE 'inserted' END AS merge_action
FROM changes
UNION ALL
SELECT *, 'unchanged' FROM airports ANTI JOIN changes USING (airport_seq_id)
