-- uses: stg_price_paid
SELECT transaction_id, date_of_transfer FROM stg_price_paid WHERE date_of_transfer > DATE '2027-01-01'
