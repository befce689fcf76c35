SELECT
    audit_id, source_name, file_checksum,
    min(audit_id) OVER (PARTITION BY file_checksum) AS first_audit_id,
    min(audit_id) OVER (PARTITION BY file_checksum, source_name) < audit_id AS seen_in_source,
    file_checksum IS NOT DISTINCT FROM
        lag(file_checksum) OVER (PARTITION BY source_name, file_type ORDER BY audit_id) AS same_as_previous
FROM file_audit
QUALIFY file_checksum IS NOT NULL AND first_audit_id < audit_id
