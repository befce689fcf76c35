-- uses: valid_sales
SELECT
    district, transaction_year, property_type,
    count(*) FILTER (old_new = 'Y') AS new_count,
    count(*) FILTER (old_new = 'N') AS established_count,
    median(price::DOUBLE) FILTER (old_new = 'Y') AS new_median,
    median(price::DOUBLE) FILTER (old_new = 'N') AS established_median,
    new_median / established_median AS premium_factor
FROM valid_sales
WHERE ppd_category_type = 'A' AND district IS NOT NULL AND property_type IN ('D', 'S', 'T', 'F')
GROUP BY district, transaction_year, property_type
HAVING new_count > 0 AND established_count > 0
