-- uses: declared_tests, int_property_transactions, dim_property, dim_date, fact_property_transactions
-- uses: staging_values = model_values stg_price_paid, date_values = model_values dim_date
-- uses: transaction_values = model_values int_property_transactions
-- uses: property_values = model_values dim_property
-- uses: fact_values = model_values fact_property_transactions
SELECT model, test, column_name, value, row_count
FROM declared_tests
JOIN (
    FROM staging_values UNION ALL FROM transaction_values UNION ALL FROM property_values
    UNION ALL FROM date_values UNION ALL FROM fact_values
) USING (model, column_name)
WHERE CASE test
    WHEN 'not_null' THEN value IS NULL
    WHEN 'unique' THEN value IS NOT NULL AND row_count > 1
    WHEN 'positive' THEN try_cast(value AS HUGEINT) <= 0
    WHEN 'not_future' THEN value > '2027-01-01'
    ELSE value IS NOT NULL AND CASE column_name
        WHEN 'property_type' THEN value NOT IN ('D', 'S', 'T', 'F', 'O')
        WHEN 'old_new' THEN value NOT IN ('Y', 'N')
        WHEN 'duration' THEN value NOT IN ('F', 'L')
        WHEN 'ppd_category_type' THEN value NOT IN ('A', 'B')
        WHEN 'record_status' THEN value NOT IN ('A', 'C', 'D')
        WHEN 'property_key' THEN value NOT IN (SELECT property_key FROM dim_property)
        WHEN 'date_of_transfer' THEN value NOT IN (SELECT date_day::VARCHAR FROM dim_date)
    END
END
