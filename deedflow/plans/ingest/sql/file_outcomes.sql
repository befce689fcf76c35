-- The audit rows of the gated deliveries $1 whose type is like $2, given their staged rows $3 and
-- the table's `all_states`. A file's `step` names the state just after it.
WITH files AS (
    SELECT $1.*, count(line_number) AS lines, count(*) FILTER (NOT well_formed) AS bad_lines
    FROM $1 LEFT JOIN judged_lines USING (delivery_id)
    WHERE landed AND file_type LIKE '$2'
    GROUP BY ALL
), conflicts AS (
    SELECT step
    FROM $3
    SEMI JOIN (SELECT step + 1 AS step, transaction_id FROM all_states) USING (step, transaction_id)
    WHERE action IN ('C', 'D')
    GROUP BY step, transaction_id
    HAVING count(*) > 1 AND min(action) = 'C'
), judged_files AS (
    SELECT *, CASE
        WHEN bad_lines > 0 THEN bad_lines || ' of ' || lines || ' lines are malformed'
        WHEN lines > 0 AND step IN (FROM conflicts)
            THEN 'the file holds conflicting actions for a stored transaction id'
    END AS error_message
    FROM (
        SELECT *, count(*) FILTER (lines > 0 AND bad_lines = 0) OVER (ORDER BY fetched_at, delivery_id) AS step
        FROM files
    )
)
SELECT
    (SELECT coalesce(max(audit_id), 0) FROM file_audit)
        + row_number() OVER (ORDER BY fetched_at, delivery_id) AS audit_id,
    file_type, s3_path, file_checksum,
    if(error_message IS NULL, 'LOADED', 'FAILED') AS status,
    CASE WHEN error_message IS NULL THEN lines END AS row_count,
    error_message, step
FROM judged_files
