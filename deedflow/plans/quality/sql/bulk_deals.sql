-- uses: valid_sales
SELECT
    postcode, date_of_transfer, price,
    count(DISTINCT [paon, saon]) AS unit_count,
    count(*) AS row_count,
    count(*) FILTER (ppd_category_type = 'B') AS category_b_rows,
    price::DOUBLE / unit_count AS price_per_unit
FROM valid_sales
WHERE postcode != '' AND paon IS NOT NULL
GROUP BY postcode, date_of_transfer, price
HAVING unit_count >= 3
