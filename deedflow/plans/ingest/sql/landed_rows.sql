-- uses: parsed_lines
-- The rows of the well-formed files among the gated deliveries $1 whose type is like $2, staged in
-- order of $3 and then of arrival.
SELECT
    dense_rank() OVER (ORDER BY $3, fetched_at, delivery_id) AS step,
    if(file_type = 'ANNUAL', 'A', record_status) AS action,
    parsed_lines.* EXCLUDE (delivery_id, line_number, _source_file),
    s3_path AS _source_file,
    TIMESTAMP '2027-01-01' AS _loaded_at
FROM parsed_lines
JOIN $1 USING (delivery_id)
WHERE landed AND file_type LIKE '$2'
    AND delivery_id NOT IN (SELECT delivery_id FROM judged_lines WHERE NOT well_formed)
