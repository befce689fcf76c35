-- uses: int_property_transactions, dim_property, dim_date, fact_property_transactions
SELECT 'stg_price_paid' AS model, 'STAGING' AS layer, 'view' AS kind, count(*) AS row_count,
    18 AS column_count
FROM stg_price_paid
UNION ALL
SELECT 'int_property_transactions', 'INTERMEDIATE', 'view', count(*), 24 FROM int_property_transactions
UNION ALL
SELECT 'dim_property', 'MART', 'table', count(*), 13 FROM dim_property
UNION ALL
SELECT 'dim_date', 'MART', 'table', count(*), 9 FROM dim_date
UNION ALL
SELECT 'fact_property_transactions', 'MART', 'table', count(*), 11 FROM fact_property_transactions
