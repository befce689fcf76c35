-- uses: valid_sales
SELECT
    CASE grouping(county, district, town_city)
        WHEN 0 THEN 'town' WHEN 1 THEN 'district' WHEN 3 THEN 'county' ELSE 'all' END AS geo_level,
    county, district, town_city,
    count(*) AS sale_count,
    sum(price) AS total_value,
    count(DISTINCT [postcode, paon, saon]) AS property_count,
    median(price::DOUBLE) AS median_price
FROM valid_sales
GROUP BY ROLLUP (county, district, town_city)
HAVING count(*) > 0
