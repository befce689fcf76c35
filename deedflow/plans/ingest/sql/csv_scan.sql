-- uses: parsed_lines
SELECT * EXCLUDE (delivery_id, line_number), TIMESTAMP '2027-01-01' AS _loaded_at
FROM parsed_lines
WHERE delivery_id NOT IN (SELECT delivery_id FROM judged_lines WHERE NOT well_formed)
