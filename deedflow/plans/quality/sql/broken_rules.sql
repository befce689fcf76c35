-- uses: with_originals = rows_with_original price_paid_raw, judged = cleaned_rows with_originals
SELECT original.*, concat_ws(
    ',',
    CASE WHEN transaction_id IS NULL THEN 'id_null' END,
    CASE WHEN count(transaction_id) OVER (PARTITION BY transaction_id) > 1 THEN 'id_repeated' END,
    CASE WHEN price IS NULL THEN 'price_null' WHEN price <= 0 THEN 'price_not_positive' END,
    CASE WHEN date_of_transfer IS NULL THEN 'date_null'
        WHEN date_of_transfer > DATE '2027-01-01' THEN 'date_future' END,
    CASE WHEN property_type NOT IN ('D', 'S', 'T', 'F', 'O') THEN 'bad_property_type' END,
    CASE WHEN old_new NOT IN ('Y', 'N') THEN 'bad_old_new' END,
    CASE WHEN duration NOT IN ('F', 'L') THEN 'bad_duration' END,
    CASE WHEN ppd_category_type NOT IN ('A', 'B') THEN 'bad_category' END,
    CASE WHEN record_status NOT IN ('A', 'C', 'D') THEN 'bad_status' END
) AS failed_rules
FROM judged
