-- uses: stg_price_paid
SELECT
    transaction_id, price, date_of_transfer,
    year(date_of_transfer)::INT AS transaction_year,
    month(date_of_transfer)::INT AS transaction_month,
    date_trunc('month', date_of_transfer)::DATE AS transaction_month_start,
    postcode,
    property_type, coalesce(types.label, 'Unknown') AS property_type_description,
    old_new, coalesce(ages.label, 'Unknown') AS property_age_category,
    duration, coalesce(tenures.label, 'Unknown') AS tenure_description,
    paon, saon, street, locality, town_city, district, county,
    ppd_category_type, record_status, _source_file, _loaded_at
FROM stg_price_paid
LEFT JOIN (
    VALUES ('D', 'Detached'), ('S', 'Semi-Detached'), ('T', 'Terraced'),
        ('F', 'Flat or Maisonette'), ('O', 'Other')
) types (code, label) ON types.code = property_type
LEFT JOIN (VALUES ('Y', 'New Build'), ('N', 'Established')) ages (code, label) ON ages.code = old_new
LEFT JOIN (VALUES ('F', 'Freehold'), ('L', 'Leasehold')) tenures (code, label) ON tenures.code = duration
