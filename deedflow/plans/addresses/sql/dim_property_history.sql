-- uses: stg_price_paid
WITH daily AS (
    SELECT postcode, paon, saon, date_of_transfer AS valid_from,
        {'property_type': property_type, 'duration': duration, 'street': street,
            'town_city': town_city, 'district': district, 'county': county} AS state
    FROM stg_price_paid
    WHERE date_of_transfer IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY postcode, paon, saon, date_of_transfer
        ORDER BY property_type DESC, duration DESC, street DESC, town_city DESC, district DESC, county DESC
    ) = 1
), starts AS (
    FROM daily
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY postcode, paon, saon ORDER BY valid_from)
)
SELECT postcode, paon, saon, row_number() OVER by_date::INT AS version_no, valid_from,
    lead(valid_from) OVER by_date AS valid_to, state.*
FROM starts
WINDOW by_date AS (PARTITION BY postcode, paon, saon ORDER BY valid_from)
