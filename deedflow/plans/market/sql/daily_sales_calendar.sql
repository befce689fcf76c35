-- uses: dim_date, fact_property_transactions
SELECT
    date_day, week, day_name, sale_count, total_value,
    sum(sale_count) OVER (ORDER BY date_day RANGE INTERVAL 27 DAYS PRECEDING)::BIGINT AS trailing_28_count,
    sum(sale_count) OVER (PARTITION BY year(date_day) ORDER BY date_day)::BIGINT AS year_to_date_count
FROM (
    SELECT date_day, week, day_name, count(date_of_transfer) AS sale_count,
        coalesce(sum(price), 0) AS total_value
    FROM dim_date LEFT JOIN fact_property_transactions ON date_of_transfer = date_day
    GROUP BY ALL
)
