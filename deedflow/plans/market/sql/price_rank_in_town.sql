-- uses: valid_sales
SELECT
    transaction_id, town_city, date_of_transfer, price,
    cume_dist() OVER (PARTITION BY town_city ORDER BY price) AS town_share,
    cume_dist() OVER (PARTITION BY town_city, transaction_year ORDER BY price) AS year_share
FROM valid_sales
WHERE town_city IS NOT NULL
