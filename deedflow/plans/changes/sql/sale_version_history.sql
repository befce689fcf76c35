-- uses: judged_changes
WITH written AS (
    SELECT 0 AS step, * FROM price_paid_raw
    UNION ALL
    SELECT * EXCLUDE (action, copies, blocking, rejected, nth)
    FROM (
        SELECT *, unnest(range(greatest(copies, 1))) AS nth
        FROM judged_changes WHERE NOT rejected AND action = if(copies > 0, 'C', 'A')
    )
), endings AS (
    SELECT DISTINCT transaction_id, step, _source_file, action
    FROM judged_changes WHERE NOT rejected AND copies > 0 AND action IN ('C', 'D')
)
SELECT
    w.* EXCLUDE (step, _loaded_at),
    if(w.transaction_id IS NULL, 1, dense_rank() OVER (PARTITION BY w.transaction_id ORDER BY w.step))::INT
        AS version_no,
    e._source_file AS ended_by_file,
    e.action AS ended_by
FROM written w
ASOF LEFT JOIN endings e ON e.transaction_id = w.transaction_id AND w.step < e.step
