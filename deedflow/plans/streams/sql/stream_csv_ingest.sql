-- uses: parsed_lines
SELECT
    'deliveries/' || delivery_id || '.csv' AS _source_file,
    count(*) FILTER (well_formed) AS loaded_rows,
    count(*) FILTER (NOT well_formed) AS quarantined_lines,
    16 * loaded_rows - coalesce(max(filled), 0) AS null_fields
FROM judged_lines
LEFT JOIN (
    SELECT delivery_id, count(*) AS filled
    FROM parsed_lines
    UNPIVOT (value FOR field IN (COLUMNS(* EXCLUDE (delivery_id, line_number, _source_file))))
    GROUP BY delivery_id
) USING (delivery_id)
GROUP BY delivery_id
