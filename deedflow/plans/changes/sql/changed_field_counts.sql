-- uses: judged_changes
WITH corrections AS (
    SELECT * EXCLUDE (action, record_status, _loaded_at, copies, blocking, rejected)
    FROM judged_changes WHERE NOT rejected AND action = 'C'
), overwritten AS (
    SELECT * EXCLUDE (record_status, _loaded_at)
    FROM (SELECT * REPLACE (step + 1 AS step) FROM all_states)
    SEMI JOIN corrections USING (step, transaction_id)
), new_values AS (
    FROM corrections UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (step, transaction_id, _source_file))))
), old_values AS (
    FROM overwritten UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (step, transaction_id, _source_file))))
)
SELECT
    n._source_file, column_name,
    count(*) AS changed_rows,
    count(*) FILTER (n.value IS NULL) AS set_to_null,
    count(*) FILTER (o.value IS NULL) AS filled_in
FROM new_values n
JOIN old_values o USING (step, transaction_id, column_name)
WHERE n.value IS DISTINCT FROM o.value
GROUP BY n._source_file, column_name
