-- uses: stream_annual_merge
SELECT * FROM price_paid_raw UNION ALL SELECT * FROM stream_annual_merge
