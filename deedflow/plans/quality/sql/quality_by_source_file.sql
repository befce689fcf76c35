-- uses: broken_rules
SELECT
    _source_file,
    count(*) AS row_count,
    count(*) FILTER (contains(failed_rules, 'id_')) AS bad_ids,
    count(*) FILTER (contains(failed_rules, 'price_')) AS bad_prices,
    count(*) FILTER (contains(failed_rules, 'date_')) AS bad_dates,
    count(*) FILTER (contains(failed_rules, 'bad_')) AS bad_codes,
    count(*) FILTER (failed_rules != '') AS failing_rows,
    failing_rows / row_count AS failing_share
FROM broken_rules
GROUP BY _source_file
