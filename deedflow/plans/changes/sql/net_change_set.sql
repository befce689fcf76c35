-- uses: monthly_merge, old_rows = sale_contents price_paid_raw, new_rows = sale_contents monthly_merge
SELECT
    transaction_id,
    CASE WHEN was IS NULL THEN 'inserted' WHEN now IS NULL THEN 'deleted' ELSE 'updated' END AS change_type,
    coalesce(len(was), 0) AS rows_before,
    coalesce(len(now), 0) AS rows_after
FROM (SELECT transaction_id, list(content ORDER BY content) AS was FROM old_rows GROUP BY ALL)
FULL JOIN (SELECT transaction_id, list(content ORDER BY content) AS now FROM new_rows GROUP BY ALL)
    USING (transaction_id)
WHERE was IS DISTINCT FROM now
