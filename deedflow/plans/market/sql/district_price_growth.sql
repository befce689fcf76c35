-- uses: district_years
SELECT *, CASE WHEN growth_factor IS NOT NULL
    THEN rank() OVER (PARTITION BY transaction_year ORDER BY growth_factor DESC NULLS LAST)
END::INT AS growth_rank
FROM (
    SELECT a.*, a.median_price / b.median_price AS growth_factor
    FROM district_years a
    LEFT JOIN district_years b ON b.district = a.district AND b.transaction_year = a.transaction_year - 1
)
