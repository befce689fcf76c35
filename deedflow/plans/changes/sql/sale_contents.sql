-- The rows $1 that have an id, with their 14 fields from price to category as one list.
SELECT transaction_id, _source_file, [
    price, date_of_transfer, postcode, property_type, old_new, duration, paon, saon,
    street, locality, town_city, district, county, ppd_category_type
] AS content
FROM $1
WHERE transaction_id IS NOT NULL
