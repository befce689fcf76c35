-- uses: staged_changes, all_states = table_states price_paid_raw staged_changes
-- Each change row with its id's stored `copies` just before its file, and the file's fate.
SELECT *, bool_or(blocking) OVER (PARTITION BY step) AS rejected
FROM (
    SELECT
        staged_changes.*,
        coalesce(n, 0) AS copies,
        n IS NOT NULL
            AND count(*) FILTER (action = 'C') OVER same_id > 0
            AND count(*) FILTER (action IN ('C', 'D')) OVER same_id > 1 AS blocking
    FROM staged_changes
    LEFT JOIN (
        SELECT step + 1 AS step, transaction_id, count(*) AS n FROM all_states GROUP BY ALL
    ) USING (step, transaction_id)
    WINDOW same_id AS (PARTITION BY step, transaction_id)
)
