-- uses: stg_price_paid, added_rows, additions = cleaned_rows added_rows, keyed = keyed_rows additions
SELECT transaction_id, _source_file, property_key, date_of_transfer, price,
    prior.day AS prior_date, prior.price AS prior_price
FROM (
    SELECT *, (
        SELECT max({'day': s.date_of_transfer, 'price': s.price})
        FROM stg_price_paid s
        WHERE s.price > 0 AND s.postcode != '' AND s.date_of_transfer < k.date_of_transfer
            AND s.postcode = k.postcode AND s.paon = k.paon AND s.saon IS NOT DISTINCT FROM k.saon
    ) AS prior
    FROM keyed k
)
