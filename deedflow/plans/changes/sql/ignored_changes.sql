-- uses: judged_changes
SELECT
    * EXCLUDE (step, action, _loaded_at, copies, blocking, rejected),
    CASE
        WHEN rejected THEN 'file_rejected'
        WHEN coalesce(action, '') NOT IN ('A', 'C', 'D') THEN 'unknown_status'
        WHEN action = 'A' AND copies > 0 THEN 'already_stored'
        WHEN action != 'A' AND copies = 0 THEN 'not_stored'
    END AS reason
FROM judged_changes
WHERE reason IS NOT NULL
