-- uses: lagged_additions
WITH covered AS (
    SELECT month_start, lag_months,
        date_diff('month', month_start, (SELECT max(_loaded_at)::DATE FROM monthly_changes))::INT AS age_months
    FROM lagged_additions
    WHERE month_start >= (SELECT date_trunc('month', min(_loaded_at)) FROM monthly_changes)
), factors AS (
    SELECT k, count(*) FILTER (lag_months <= k + 1) / nullif(count(*) FILTER (lag_months <= k), 0) AS factor
    FROM (SELECT lag_months, unnest(range(age_months)) AS k FROM covered)
    GROUP BY k
)
SELECT
    month_start, age_months, count(*) AS reported_sales,
    count(*) * coalesce((SELECT product(factor) FROM factors WHERE k >= age_months), 1) AS expected_sales
FROM covered
GROUP BY month_start, age_months
