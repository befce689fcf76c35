-- uses: with_originals = rows_with_original monthly_changes, incoming = cleaned_rows with_originals
SELECT transaction_id, a._loaded_at AS added_at, a.price AS added_price,
    f.record_status AS followed_by, f._loaded_at AS followed_at, f.price AS followed_price
FROM incoming a
JOIN incoming f USING (transaction_id)
WHERE a.original.record_status = 'A' AND f.original.record_status IN ('C', 'D')
    AND f._loaded_at > a._loaded_at AND f._loaded_at <= a._loaded_at + INTERVAL 90 DAYS
