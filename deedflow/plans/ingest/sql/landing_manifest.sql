-- uses: delivery_files
SELECT
    path, strlen(content) AS size_bytes, line_count, sha256(content) AS file_checksum,
    first_value(path) OVER (PARTITION BY content ORDER BY fetched_at, delivery_id) AS first_path
FROM (SELECT *, 'deliveries/' || delivery_id || '.csv' AS path FROM delivery_files)
