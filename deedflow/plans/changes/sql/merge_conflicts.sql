-- uses: judged_changes
SELECT
    _source_file, transaction_id,
    count(*) FILTER (action = 'A') AS additions,
    count(*) FILTER (action = 'C') AS changes,
    count(*) FILTER (action = 'D') AS deletes,
    count(*) FILTER (coalesce(action, '') NOT IN ('A', 'C', 'D')) AS others,
    max(copies) > 0 AS stored,
    bool_or(blocking) AS blocking
FROM judged_changes
WHERE transaction_id IS NOT NULL
GROUP BY _source_file, transaction_id
HAVING count(*) > 1
