-- uses: staged_changes, all_states = table_states price_paid_raw staged_changes
-- uses: cleaned_states = cleaned_rows all_states
WITH totals AS (
    SELECT step, date_trunc('month', date_of_transfer)::DATE AS month_start, count(*) AS n,
        coalesce(sum(price), 0) AS total
    FROM cleaned_states GROUP BY ALL
), moves AS (
    SELECT
        coalesce(a.step, b.step + 1) AS step,
        coalesce(a.month_start, b.month_start) AS month_start,
        coalesce(a.n, 0) - coalesce(b.n, 0) AS count_change,
        coalesce(a.total, 0) - coalesce(b.total, 0) AS value_change,
        coalesce(a.n, 0) AS count_after,
        coalesce(a.total, 0) AS value_after
    FROM totals a
    FULL JOIN totals b ON a.step = b.step + 1 AND a.month_start IS NOT DISTINCT FROM b.month_start
)
SELECT * EXCLUDE (step)
FROM (SELECT DISTINCT _source_file, step FROM staged_changes)
JOIN moves USING (step)
WHERE count_change != 0 OR value_change != 0
