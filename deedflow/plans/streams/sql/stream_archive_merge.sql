-- uses: gated = gated_deliveries file_audit, staged = landed_rows gated MONTHLY fetched_at
-- uses: loaded = last_state price_paid_raw staged
SELECT * FROM loaded
