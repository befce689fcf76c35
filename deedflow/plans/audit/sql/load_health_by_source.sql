-- uses: audit_apply_updates
SELECT
    source_name, file_type,
    count(*) AS file_count,
    count(*) FILTER (status = 'LOADED') AS loaded,
    count(*) FILTER (status = 'FAILED') AS failed,
    count(*) FILTER (status NOT IN ('LOADED', 'FAILED')) AS pending,
    count(error_message) FILTER (status = 'LOADED') AS recovered,
    coalesce(sum(row_count) FILTER (status = 'LOADED'), 0)::BIGINT AS rows_loaded,
    median(took) FILTER (status = 'LOADED') AS median_seconds,
    max(took) FILTER (status = 'LOADED') AS max_seconds
FROM (SELECT *, (epoch_us(completed_ts) - epoch_us(started_ts)) / 1e6 AS took FROM audit_apply_updates)
GROUP BY source_name, file_type
