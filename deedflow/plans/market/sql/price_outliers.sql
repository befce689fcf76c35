-- uses: valid_sales
SELECT *, if(price::DOUBLE > peer_median, 'high', 'low') AS direction
FROM (
    SELECT transaction_id, district, property_type, date_of_transfer, price,
        count(*) OVER peers AS peer_count, median(price::DOUBLE) OVER peers AS peer_median
    FROM valid_sales
    WINDOW peers AS (PARTITION BY district, property_type, transaction_year)
)
WHERE peer_count >= 5 AND (price::DOUBLE > 5 * peer_median OR 5 * price::DOUBLE < peer_median)
