-- uses: stg_price_paid, keyed = keyed_rows stg_price_paid
SELECT property_key, postcode, paon, saon, address_count, count(*) AS address_rows, key_rows
FROM keyed
JOIN (
    SELECT property_key, count(DISTINCT [postcode, paon, saon]) AS address_count, count(*) AS key_rows
    FROM keyed GROUP BY ALL
) USING (property_key)
WHERE address_count > 1
GROUP BY ALL
