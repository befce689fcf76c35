-- uses: staged_changes, all_states = table_states price_paid_raw staged_changes
SELECT * EXCLUDE (step)
FROM all_states
WHERE step = (
    SELECT count(DISTINCT _source_file) FROM monthly_changes
    WHERE _source_file < 'monthly/archive/2026/20260701'
)
