-- uses: stg_price_paid
SELECT [saon, paon, street, town_city] AS home, postcode AS spelling, date_of_transfer AS day
FROM stg_price_paid
