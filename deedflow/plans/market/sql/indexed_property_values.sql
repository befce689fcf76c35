-- uses: district_years
SELECT
    postcode, paon, saon, s.district, date_of_transfer AS last_sold_on, price AS last_price,
    price::DOUBLE * target.median_price / base.median_price AS estimated_value
FROM (
    FROM valid_sales
    WHERE postcode != '' AND paon IS NOT NULL AND transaction_year < 2026
    QUALIFY row_number() OVER (
        PARTITION BY postcode, paon, saon ORDER BY date_of_transfer DESC, price DESC, district NULLS LAST
    ) = 1
) s
LEFT JOIN district_years base ON base.district = s.district AND base.transaction_year = s.transaction_year
LEFT JOIN district_years target ON target.district = s.district AND target.transaction_year = 2025
