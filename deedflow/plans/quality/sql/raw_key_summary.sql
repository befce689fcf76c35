SELECT
    count(*) AS total_rows,
    count(DISTINCT transaction_id) AS distinct_transaction_ids,
    count(*) - count(transaction_id) AS null_ids,
    count(transaction_id) - count(DISTINCT transaction_id) AS surplus_rows,
    count(*) FILTER (record_status = 'C') AS changed_rows
FROM price_paid_raw
