-- uses: gated = gated_deliveries file_audit, staged = landed_rows gated % file_type
-- uses: requested = reloaded_rows gated staged, loaded = last_state price_paid_raw requested
SELECT * FROM loaded
