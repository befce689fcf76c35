-- uses: stg_price_paid
SELECT *
FROM (
    SELECT transaction_id, count(*) AS transaction_count, count(DISTINCT price) AS distinct_prices,
        count(DISTINCT date_of_transfer) AS distinct_dates, count(DISTINCT postcode) AS distinct_postcodes
    FROM stg_price_paid
    GROUP BY ALL
)
WHERE transaction_count > 1
ORDER BY transaction_count DESC, transaction_id NULLS LAST
LIMIT 20
