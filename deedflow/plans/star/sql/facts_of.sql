-- uses: cleaned_for_facts = cleaned_rows $1, keyed_for_facts = keyed_rows cleaned_for_facts
-- The facts of the raw rows $1.
SELECT
    transaction_id, property_key, date_of_transfer,
    year(date_of_transfer)::INT AS transaction_year,
    month(date_of_transfer)::INT AS transaction_month,
    date_trunc('month', date_of_transfer)::DATE AS transaction_month_start,
    price, ppd_category_type, record_status, _source_file, _loaded_at
FROM keyed_for_facts
