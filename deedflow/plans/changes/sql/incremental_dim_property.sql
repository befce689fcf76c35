-- uses: stg_price_paid, monthly_merge, cleaned_after = cleaned_rows monthly_merge
-- uses: old_rows = keyed_rows stg_price_paid, new_rows = keyed_rows cleaned_after
SELECT
    postcode, paon, saon, property_key,
    CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' ELSE 'kept' END AS action,
    rows_before, rows_after
FROM (
    SELECT postcode, paon, saon, property_key,
        count(*) FILTER (is_old) AS rows_before, count(*) FILTER (NOT is_old) AS rows_after
    FROM (SELECT *, true AS is_old FROM old_rows UNION ALL SELECT *, false FROM new_rows)
    GROUP BY ALL
)
WHERE rows_before != rows_after
