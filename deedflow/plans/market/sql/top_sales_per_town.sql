-- uses: valid_sales
SELECT
    town_city,
    row_number() OVER (
        PARTITION BY town_city
        ORDER BY price DESC, date_of_transfer DESC, transaction_id, postcode, paon, saon
    )::INT AS sale_position,
    transaction_id, price, date_of_transfer, postcode, paon, saon
FROM valid_sales
WHERE town_city IS NOT NULL
QUALIFY sale_position <= 10
