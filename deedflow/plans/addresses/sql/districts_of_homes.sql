-- uses: stg_price_paid
SELECT [saon, postcode, paon] AS home, district AS spelling, date_of_transfer AS day
FROM stg_price_paid
