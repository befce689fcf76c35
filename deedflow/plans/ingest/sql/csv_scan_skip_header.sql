-- uses: parsed_lines
SELECT * EXCLUDE (delivery_id, line_number)
FROM parsed_lines
WHERE line_number > 1
    AND delivery_id NOT IN (SELECT delivery_id FROM judged_lines WHERE NOT well_formed AND line_number > 1)
