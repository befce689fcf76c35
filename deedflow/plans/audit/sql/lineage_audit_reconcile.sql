-- uses: audit_apply_updates
SELECT
    path, coalesce(n, 0) AS raw_rows, coalesce(m, 0) AS audit_rows, status,
    CASE WHEN m IS NULL THEN 'unaudited' WHEN n IS NULL THEN 'no_rows'
        WHEN status != 'LOADED' THEN 'not_loaded' ELSE 'ok' END AS finding
FROM (SELECT _source_file AS path, count(*) AS n FROM price_paid_raw GROUP BY ALL)
FULL JOIN (
    SELECT s3_path AS path, count(*) AS m, arg_max(status, audit_id) AS status
    FROM audit_apply_updates WHERE source_name = 'LAND_REGISTRY' GROUP BY ALL
) USING (path)
