-- uses: int_property_transactions, keyed = keyed_rows int_property_transactions
SELECT
    property_key, postcode, paon, saon, street, locality, town_city, district, county,
    property_type, property_type_description, property_age_category, tenure_description
FROM keyed
QUALIFY row_number() OVER (
    PARTITION BY postcode, paon, saon
    ORDER BY date_of_transfer DESC, transaction_id DESC, street DESC, locality DESC, town_city DESC,
        district DESC, county DESC, property_type DESC, old_new DESC, duration DESC
) = 1
