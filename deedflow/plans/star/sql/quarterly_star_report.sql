-- uses: fact_property_transactions, dim_property
SELECT
    year(date_of_transfer) AS year, quarter(date_of_transfer) AS quarter,
    county, property_type_description, count(*) AS sale_count, sum(price) AS total_value
FROM fact_property_transactions
JOIN (
    SELECT DISTINCT ON (property_key) * FROM dim_property
    ORDER BY postcode NULLS FIRST, paon NULLS FIRST, saon NULLS FIRST
) USING (property_key)
GROUP BY ALL
