-- uses: with_originals = rows_with_original monthly_changes, incoming = cleaned_rows with_originals
SELECT
    _loaded_at::DATE AS load_day,
    count(*) AS row_count,
    count(*) - count(transaction_id) AS null_ids,
    count(*) - count(*) FILTER (price > 0) AS bad_prices,
    count(*) - count(*) FILTER (date_of_transfer <= _loaded_at::DATE) AS bad_dates,
    count(*) FILTER (
        property_type NOT IN ('D', 'S', 'T', 'F', 'O') OR old_new NOT IN ('Y', 'N')
        OR duration NOT IN ('F', 'L') OR ppd_category_type NOT IN ('A', 'B')
    ) AS bad_codes,
    count(*) - count(*) FILTER (original.record_status IN ('A', 'C', 'D')) AS bad_statuses
FROM incoming
GROUP BY ALL
