-- uses: stg_price_paid, incoming = cleaned_rows monthly_changes
SELECT transaction_id, _source_file, postcode, paon, saon, date_of_transfer, price, record_status
FROM incoming i
WHERE NOT EXISTS (
    SELECT 1 FROM stg_price_paid s
    WHERE [s.postcode, s.paon, s.saon] IS NOT DISTINCT FROM [i.postcode, i.paon, i.saon]
)
