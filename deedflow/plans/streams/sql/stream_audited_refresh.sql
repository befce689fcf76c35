-- uses: gated = gated_deliveries file_audit, staged = landed_rows gated MONTHLY fetched_at
-- uses: all_states = table_states price_paid_raw staged, cleaned_states = cleaned_rows all_states
-- uses: outcomes = file_outcomes gated MONTHLY staged
SELECT
    audit_id, s3_path, status, row_count, error_message,
    count(s.step) AS fact_rows,
    count(DISTINCT (postcode, paon, saon)) FILTER (s.step IS NOT NULL) AS property_rows,
    least(coalesce(max(date_of_transfer) - min(date_of_transfer) + 1, 0), 20000) AS calendar_days,
    count(*) FILTER (_source_file = s3_path) AS file_facts
FROM outcomes
LEFT JOIN cleaned_states s ON s.step = outcomes.step
GROUP BY ALL
