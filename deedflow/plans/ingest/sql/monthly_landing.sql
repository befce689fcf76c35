-- uses: gated = gated_deliveries file_audit
SELECT
    delivery_id, file_checksum, landed,
    CASE WHEN landed THEN s3_path END AS s3_path,
    CASE WHEN landed THEN (SELECT coalesce(max(audit_id), 0) FROM file_audit)
        + count(*) FILTER (landed) OVER (ORDER BY fetched_at, delivery_id) END AS audit_id,
    landed AND count(*) FILTER (landed) OVER (ORDER BY fetched_at DESC, delivery_id DESC) = 1 AS is_current
FROM gated
WHERE file_type = 'MONTHLY'
