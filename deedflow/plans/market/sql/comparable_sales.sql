-- uses: valid_sales
SELECT
    transaction_id, town_city, property_type, date_of_transfer, price,
    count(*) OVER year_before AS comparable_count,
    avg(price::DOUBLE) OVER year_before AS comparable_mean,
    price::DOUBLE / comparable_mean AS price_ratio
FROM valid_sales
WHERE town_city IS NOT NULL AND property_type IN ('D', 'S', 'T', 'F', 'O')
WINDOW year_before AS (
    PARTITION BY town_city, property_type ORDER BY date_of_transfer
    RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
