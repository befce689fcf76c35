-- uses: gated = gated_deliveries file_audit
SELECT
    delivery_id, s3_path, landed,
    CASE WHEN landed THEN file_checksum END AS file_checksum,
    CASE WHEN landed THEN (SELECT coalesce(max(audit_id), 0) FROM file_audit)
        + count(*) FILTER (landed) OVER (ORDER BY fetched_at, delivery_id) END AS audit_id
FROM gated
WHERE file_type = 'ANNUAL'
