-- uses: stg_price_paid, in_raw = sale_contents price_paid_raw, in_files = sale_contents annual_rows
WITH stored_ids AS (
    SELECT transaction_id, count(*) AS raw_rows, list_sort(list(DISTINCT content)) AS contents
    FROM in_raw GROUP BY ALL
), file_ids AS (
    SELECT _source_file, transaction_id, count(*) AS file_rows, list_sort(list(DISTINCT content)) AS contents
    FROM in_files GROUP BY ALL
), missing AS (
    SELECT 'annual/' || y || '/pp-' || y || '.csv' AS path, transaction_id
    FROM (SELECT year(date_of_transfer) AS y, transaction_id FROM stg_price_paid)
    WHERE path IN (SELECT _source_file FROM annual_rows)
    EXCEPT
    SELECT _source_file, transaction_id FROM annual_rows
)
SELECT _source_file, transaction_id, if(raw_rows IS NULL, 'not_stored', 'differs') AS finding,
    file_rows, coalesce(raw_rows, 0) AS raw_rows
FROM file_ids LEFT JOIN stored_ids USING (transaction_id)
WHERE file_ids.contents IS DISTINCT FROM stored_ids.contents
UNION ALL
SELECT path, transaction_id, 'missing_from_file', 0, raw_rows
FROM missing JOIN stored_ids USING (transaction_id)
