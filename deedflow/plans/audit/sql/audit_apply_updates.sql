SELECT a.* REPLACE (
    coalesce(u.status, a.status) AS status,
    coalesce(u.row_count, a.row_count) AS row_count,
    coalesce(u.error_message, a.error_message) AS error_message,
    coalesce(u.completed_ts, a.completed_ts) AS completed_ts,
    coalesce(u.last_ts, a.updated_ts) AS updated_ts
)
FROM file_audit a
LEFT JOIN (
    SELECT
        audit_id,
        last(status ORDER BY updated_ts, update_id) AS status,
        last(row_count ORDER BY updated_ts, update_id) FILTER (row_count IS NOT NULL) AS row_count,
        last(error_message ORDER BY updated_ts, update_id) FILTER (error_message IS NOT NULL)
            AS error_message,
        max(updated_ts) FILTER (status IN ('LOADED', 'FAILED')) AS completed_ts,
        max(updated_ts) AS last_ts
    FROM audit_updates
    GROUP BY audit_id
) u USING (audit_id)
