-- uses: stg_price_paid, raw_values = model_values price_paid_raw
-- uses: cleaned_values = model_values stg_price_paid
SELECT
    column_name,
    coalesce(sum(row_count) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(max(cleaned_nulls), 0) - null_count AS lost_in_cleaning,
    count(value) AS distinct_values,
    max(length(value))::INT AS max_length,
    first(value ORDER BY row_count DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(row_count) FILTER (value IS NOT NULL), 0) AS top_count
FROM (SELECT column_name FROM (DESCRIBE price_paid_raw) WHERE column_name[1] != '_')
LEFT JOIN raw_values USING (column_name)
LEFT JOIN (SELECT column_name, row_count AS cleaned_nulls FROM cleaned_values WHERE value IS NULL)
    USING (column_name)
GROUP BY column_name
