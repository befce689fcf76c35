SELECT
    _source_file, record_status, count(*) AS record_count,
    row_number() OVER (PARTITION BY _source_file ORDER BY record_status NULLS LAST)::INT AS sort_position
FROM monthly_changes
GROUP BY _source_file, record_status
