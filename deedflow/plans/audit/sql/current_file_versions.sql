SELECT
    source_name, audit_id, s3_path, file_checksum,
    lag(file_checksum) OVER (source ORDER BY audit_id) AS previous_checksum,
    count(*) OVER source AS version_count,
    count(DISTINCT file_checksum) OVER source AS distinct_contents
FROM file_audit
WHERE file_type = 'MONTHLY'
WINDOW source AS (PARTITION BY source_name)
QUALIFY audit_id = max(audit_id) OVER source
