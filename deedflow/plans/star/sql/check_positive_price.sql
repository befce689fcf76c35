-- uses: stg_price_paid
SELECT transaction_id, price FROM stg_price_paid WHERE price <= 0
