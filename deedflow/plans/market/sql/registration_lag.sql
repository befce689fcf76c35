-- uses: lagged_additions
SELECT DISTINCT
    county, lag_months,
    count(*) OVER (PARTITION BY county, lag_months) AS additions,
    cume_dist() OVER (PARTITION BY county ORDER BY lag_months) AS cumulative_share
FROM lagged_additions
