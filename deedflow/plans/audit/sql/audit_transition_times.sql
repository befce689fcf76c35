WITH states AS (
    SELECT audit_id, false AS is_update, NULL AS update_id, status, updated_ts FROM file_audit
    UNION
    SELECT audit_id, true, update_id, status, updated_ts
    FROM audit_updates SEMI JOIN file_audit USING (audit_id)
), moves AS (
    SELECT
        audit_id,
        lag(status) OVER in_order AS from_status,
        status AS to_status,
        (epoch_us(updated_ts) - epoch_us(lag(updated_ts) OVER in_order)) / 1e6 AS took
    FROM states
    WINDOW in_order AS (PARTITION BY audit_id ORDER BY is_update, updated_ts, update_id)
    QUALIFY is_update
)
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT audit_id) AS file_count,
    avg(took) AS mean_seconds, max(took) AS max_seconds
FROM moves
GROUP BY from_status, to_status
