WITH pairs AS (
    SELECT c._source_file, c.transaction_id, c.record_status, coalesce(n, 0) AS n
    FROM monthly_changes c
    LEFT JOIN (SELECT transaction_id, count(*) AS n FROM price_paid_raw GROUP BY ALL) USING (transaction_id)
), files AS (
    SELECT DISTINCT _source_file, _source_file IN (
        SELECT _source_file FROM pairs WHERE n > 0 AND record_status IN ('C', 'D')
        GROUP BY _source_file, transaction_id HAVING count(*) > 1 AND min(record_status) = 'C'
    ) AS rejected
    FROM monthly_changes
), accepted AS (
    SELECT pairs.* FROM pairs JOIN files USING (_source_file) WHERE NOT rejected
), merged AS (
    SELECT _source_file, transaction_id, coalesce(a.record_status, r.record_status) AS status
    FROM (
        SELECT unnest((SELECT list(_source_file) FROM files)) AS _source_file, transaction_id, record_status
        FROM price_paid_raw
    ) r
    LEFT JOIN (FROM accepted WHERE record_status IN ('C', 'D')) a USING (_source_file, transaction_id)
    WHERE a.record_status IS DISTINCT FROM 'D'
    UNION ALL
    SELECT _source_file, transaction_id, 'A' FROM accepted WHERE record_status = 'A' AND n = 0
), after_merge AS (
    SELECT _source_file, transaction_id, count(*) AS m, count(*) FILTER (status = 'C') AS changed
    FROM merged GROUP BY ALL
)
SELECT
    _source_file, rejected,
    (SELECT count(*) FROM price_paid_raw) AS rows_before,
    count(*) FILTER (record_status = 'A') AS additions,
    count(*) FILTER (record_status = 'A' AND n = 0) AS additions_new,
    sum(if(record_status = 'A', n, 0))::BIGINT AS additions_existing,
    sum(if(record_status = 'C', n, 0))::BIGINT AS changes_before,
    sum(if(record_status = 'D', n, 0))::BIGINT AS deletes_before,
    (SELECT count(*) FROM merged WHERE merged._source_file = files._source_file) AS rows_after,
    count(*) FILTER (record_status = 'A' AND m IS NULL) AS additions_missing,
    sum(if(record_status = 'C', coalesce(changed, 0), 0))::BIGINT AS changes_after,
    sum(if(record_status = 'D', coalesce(m, 0), 0))::BIGINT AS deletes_after
FROM files
JOIN pairs USING (_source_file)
LEFT JOIN after_merge USING (_source_file, transaction_id)
GROUP BY files._source_file, rejected
