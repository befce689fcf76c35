SELECT * REPLACE (TIMESTAMP '2027-01-01' AS _loaded_at)
FROM annual_rows a
WHERE NOT EXISTS (SELECT 1 FROM price_paid_raw r WHERE r.transaction_id = a.transaction_id)
    AND NOT EXISTS (
        SELECT 1 FROM annual_rows e
        WHERE e.transaction_id = a.transaction_id AND e._source_file < a._source_file
    )
