-- uses: audit_apply_updates
SELECT
    audit_id, source_name, file_type, s3_path, status,
    (SELECT count(DISTINCT update_id) FROM audit_updates u
        WHERE u.audit_id = a.audit_id AND u.status = 'FAILED') AS failed_updates,
    count(*) FILTER (status != 'LOADED') OVER (feed ORDER BY audit_id) AS retry_position,
    count(*) FILTER (status = 'LOADED') OVER (feed ORDER BY audit_id DESC) AS loaded_since
FROM audit_apply_updates a
WINDOW feed AS (PARTITION BY source_name, file_type)
QUALIFY status != 'LOADED'
