-- uses: gated = gated_deliveries file_audit, staged = landed_rows gated % fetched_at
-- uses: loaded = last_state price_paid_raw staged, outcomes = file_outcomes gated % staged
SELECT * EXCLUDE (step), (SELECT count(*) FROM loaded WHERE _source_file = s3_path) AS raw_rows
FROM outcomes
