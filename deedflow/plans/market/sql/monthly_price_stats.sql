-- uses: valid_sales
SELECT
    transaction_month_start, county, property_type_description,
    count(*) AS sale_count,
    sum(price) AS total_value,
    avg(price::DOUBLE) AS mean_price,
    median(price::DOUBLE) AS median_price,
    min(price) AS min_price,
    max(price) AS max_price,
    count(*) FILTER (old_new = 'Y') / count(*) AS new_build_share,
    count(*) FILTER (duration = 'L') / count(*) AS leasehold_share
FROM valid_sales
GROUP BY ALL
