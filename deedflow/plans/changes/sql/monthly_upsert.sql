WITH winners AS (
    SELECT * REPLACE (TIMESTAMP '2027-01-01' AS _loaded_at)
    FROM monthly_changes
    WHERE transaction_id IS NOT NULL AND upper(trim(record_status, ' ')) IN ('A', 'C', 'D')
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY _source_file DESC, upper(trim(record_status, ' ')) DESC, price DESC,
            date_of_transfer DESC, postcode DESC, property_type DESC, old_new DESC, duration DESC,
            paon DESC, saon DESC, street DESC, locality DESC, town_city DESC, district DESC,
            county DESC, ppd_category_type DESC, record_status DESC
    ) = 1
)
SELECT * FROM price_paid_raw ANTI JOIN winners USING (transaction_id)
UNION ALL
SELECT * FROM winners WHERE upper(trim(record_status, ' ')) != 'D'
