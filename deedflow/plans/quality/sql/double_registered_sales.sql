-- uses: valid_sales
SELECT postcode, paon, saon, date_of_transfer, price, count(DISTINCT transaction_id) AS id_count,
    min(transaction_id) AS first_id, max(transaction_id) AS last_id, count(*) AS row_count
FROM valid_sales
WHERE postcode != '' AND paon IS NOT NULL
GROUP BY ALL
HAVING id_count > 1
