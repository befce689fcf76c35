-- uses: stg_price_paid
SELECT column_name, bad_value, count(*) AS row_count, count(DISTINCT _source_file) AS file_count,
    min(_loaded_at) AS first_loaded_at
FROM stg_price_paid
UNPIVOT (bad_value FOR column_name IN (property_type, old_new, duration, ppd_category_type, record_status))
WHERE NOT regexp_full_match(bad_value, CASE column_name
    WHEN 'property_type' THEN '[DSTFO]' WHEN 'old_new' THEN '[YN]' WHEN 'duration' THEN '[FL]'
    WHEN 'ppd_category_type' THEN '[AB]' ELSE '[ACD]' END)
GROUP BY column_name, bad_value
