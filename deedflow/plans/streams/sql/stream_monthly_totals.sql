-- uses: added_rows, additions = cleaned_rows added_rows
SELECT date_trunc('month', date_of_transfer)::DATE AS month_start, district, count(*) AS sale_count,
    sum(price) AS total_value, max(price) AS max_price, max(_loaded_at) AS last_loaded_at
FROM additions
WHERE price > 0 AND date_of_transfer <= DATE '2027-01-01'
GROUP BY ALL
