-- uses: delivery_files
-- Whether and where each delivery lands, given the audit table $1.
SELECT
    delivery_id, file_type, fetched_at, sha256(content) AS file_checksum, s3_path,
    row_number() OVER (PARTITION BY file_year ORDER BY fetched_at, delivery_id) = 1
        AND s3_path NOT IN (SELECT s3_path FROM $1) AS landed
FROM (SELECT *, 'annual/' || file_year || '/pp-' || file_year || '.csv' AS s3_path FROM delivery_files)
WHERE file_type = 'ANNUAL' AND file_year IS NOT NULL
UNION ALL
SELECT
    delivery_id, file_type, fetched_at, sha256(content),
    strftime(fetched_at, 'monthly/archive/%Y/%Y%m%d_pp-monthly-update-new-version_')
        || sha256(content) || '.csv',
    content IS DISTINCT FROM lag(content) OVER (ORDER BY fetched_at, delivery_id)
FROM delivery_files
WHERE file_type = 'MONTHLY'
