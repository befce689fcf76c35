-- uses: no_audit = emptied file_audit, no_raw = emptied price_paid_raw
-- uses: gated = gated_deliveries no_audit, staged = landed_rows gated % file_type
-- uses: loaded = last_state no_raw staged
SELECT * FROM loaded
