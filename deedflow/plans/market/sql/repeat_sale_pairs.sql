-- uses: valid_sales
WITH sale_days AS (
    SELECT postcode, paon, saon, date_of_transfer, max(price) AS price,
        row_number() OVER (PARTITION BY postcode, paon, saon ORDER BY date_of_transfer) AS nth
    FROM valid_sales
    WHERE postcode != '' AND paon IS NOT NULL
    GROUP BY postcode, paon, saon, date_of_transfer
)
SELECT
    a.postcode, a.paon, a.saon,
    a.date_of_transfer AS bought_on, a.price AS bought_price,
    b.date_of_transfer AS sold_on, b.price AS sold_price,
    (b.date_of_transfer - a.date_of_transfer)::INT AS days_held,
    b.price::DOUBLE / a.price::DOUBLE AS price_ratio
FROM sale_days a
JOIN sale_days b
    ON b.postcode = a.postcode AND b.paon = a.paon AND b.saon IS NOT DISTINCT FROM a.saon
    AND b.nth = a.nth + 1
