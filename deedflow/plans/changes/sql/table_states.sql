-- The table $1 after each `step` of the staged rows $2, which are merged one file at a time.
-- A marker row, which is not `real`, keeps the recursion going while the table is empty.
WITH RECURSIVE states AS (
    SELECT 0::BIGINT AS step, true AS real, * FROM $1
    UNION ALL BY NAME
    SELECT 0::BIGINT AS step, false AS real
), merged AS (
    FROM states
    UNION ALL (
        WITH file AS (
            SELECT *, transaction_id IN (SELECT transaction_id FROM merged) IS TRUE AS stored
            FROM $2
            WHERE step = (SELECT max(step) + 1 FROM merged)
        ), accepted AS (
            FROM file
            WHERE NOT EXISTS (
                SELECT 1 FROM file WHERE stored AND action IN ('C', 'D')
                GROUP BY transaction_id HAVING count(*) > 1 AND min(action) = 'C'
            )
        )
        SELECT * REPLACE (step + 1 AS step)
        FROM merged
        ANTI JOIN (FROM accepted WHERE action IN ('C', 'D')) USING (transaction_id)
        WHERE step < (SELECT max(step) FROM $2)
        UNION ALL
        SELECT step, true, accepted.* EXCLUDE (step, action, stored)
        FROM accepted
        LEFT JOIN (SELECT transaction_id FROM merged) USING (transaction_id)
        WHERE action = if(stored, 'C', 'A')
    )
)
SELECT * EXCLUDE (real) FROM merged WHERE real
