-- Cleans the raw rows $1.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN try_cast(trim(price, ' ') AS DECIMAL(38, 0)) END AS price,
    CASE WHEN regexp_full_match(
            trim(date_of_transfer, ' '),
            '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?')
        THEN try_cast(left(trim(date_of_transfer, ' '), 10) AS DATE) END AS date_of_transfer,
    upper(trim(postcode, ' ')) AS postcode,
    upper(trim(property_type, ' ')) AS property_type,
    upper(trim(old_new, ' ')) AS old_new,
    upper(trim(duration, ' ')) AS duration,
    nullif(trim(paon, ' '), '') AS paon,
    nullif(trim(saon, ' '), '') AS saon,
    nullif(trim(street, ' '), '') AS street,
    nullif(trim(locality, ' '), '') AS locality,
    nullif(trim(town_city, ' '), '') AS town_city,
    nullif(trim(district, ' '), '') AS district,
    nullif(trim(county, ' '), '') AS county,
    upper(trim(ppd_category_type, ' ')) AS ppd_category_type,
    upper(trim(record_status, ' ')) AS record_status
)
FROM $1
