-- uses: stg_price_paid
SELECT
    date_day,
    year(date_day)::INT AS year,
    quarter(date_day)::INT AS quarter,
    month(date_day)::INT AS month,
    strftime(date_day, '%b') AS month_name,
    week(date_day)::INT AS week,
    day(date_day)::INT AS day,
    dayofweek(date_day)::INT AS day_of_week,
    strftime(date_day, '%a') AS day_name
FROM (
    SELECT (SELECT min(date_of_transfer) FROM stg_price_paid) + n::INT AS date_day
    FROM range(20000) offsets (n)
)
WHERE date_day <= (SELECT max(date_of_transfer) FROM stg_price_paid)
