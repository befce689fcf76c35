-- uses: gated = gated_deliveries file_audit, staged = landed_rows gated ANNUAL fetched_at
-- uses: loaded = last_state price_paid_raw staged, facts = facts_of loaded
SELECT * FROM facts
