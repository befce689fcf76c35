-- uses: added_rows, additions = cleaned_rows added_rows
SELECT county, date_trunc('month', date_of_transfer)::DATE AS month_start,
    date_diff('month', date_of_transfer, _loaded_at::DATE)::INT AS lag_months
FROM additions
WHERE date_of_transfer <= _loaded_at::DATE
