-- uses: gated = gated_deliveries file_audit
SELECT *, file_checksum != kept_checksum AS content_differs
FROM (
    SELECT delivery_id, s3_path, file_checksum, coalesce(
        (SELECT k.file_checksum FROM gated k WHERE k.landed AND k.s3_path = g.s3_path),
        (SELECT last(a.file_checksum ORDER BY audit_id) FROM file_audit a WHERE a.s3_path = g.s3_path)
    ) AS kept_checksum
    FROM gated g
    WHERE file_type = 'ANNUAL' AND NOT landed
)
