-- uses: stg_price_paid
SELECT postcode, paon, saon, column_name, count(*) AS distinct_values, sum(n)::BIGINT AS row_count,
    max(n) AS majority_rows
FROM (
    SELECT postcode, paon, saon, column_name, value, count(*) AS n
    FROM stg_price_paid UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (
            street, locality, town_city, district, county, property_type, old_new, duration))
    GROUP BY ALL
)
GROUP BY ALL
HAVING distinct_values > 1
