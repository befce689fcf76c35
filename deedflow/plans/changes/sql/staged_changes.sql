SELECT
    dense_rank() OVER (ORDER BY _source_file) AS step,
    record_status AS action,
    * REPLACE (TIMESTAMP '2027-01-01' AS _loaded_at)
FROM monthly_changes
