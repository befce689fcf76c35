SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies
FROM price_paid_raw
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY _loaded_at DESC, _source_file DESC, price DESC, date_of_transfer DESC, postcode DESC,
        property_type DESC, old_new DESC, duration DESC, paon DESC, saon DESC, street DESC,
        locality DESC, town_city DESC, district DESC, county DESC, ppd_category_type DESC,
        record_status DESC
) = 1
