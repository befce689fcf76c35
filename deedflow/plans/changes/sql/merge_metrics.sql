-- uses: judged_changes, ignored_changes
SELECT
    _source_file,
    sum(n)::BIGINT AS file_rows,
    rejected,
    sum(if(NOT rejected AND action = 'A' AND copies = 0, n, 0))::BIGINT AS inserted,
    sum(if(NOT rejected AND action = 'C', copies, 0))::BIGINT AS updated,
    sum(if(NOT rejected AND action = 'D', copies, 0))::BIGINT AS deleted,
    (SELECT count(*) FROM ignored_changes i WHERE i._source_file = j._source_file) AS ignored,
    (SELECT count(*) FROM all_states s WHERE s.step = j.step) AS rows_after
FROM (
    SELECT step, _source_file, rejected, transaction_id, action, copies, count(*) AS n
    FROM judged_changes GROUP BY ALL
) j
GROUP BY step, _source_file, rejected
