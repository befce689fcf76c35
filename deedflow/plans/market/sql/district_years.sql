-- uses: valid_sales
SELECT district, transaction_year, count(*) AS sale_count, median(price::DOUBLE) AS median_price
FROM valid_sales
WHERE district IS NOT NULL
GROUP BY ALL
