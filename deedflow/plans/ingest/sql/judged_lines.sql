SELECT
    delivery_id,
    row_number() OVER (PARTITION BY delivery_id ORDER BY line_id) AS line_number,
    line_text,
    regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){16}') AS well_formed
FROM delivery_lines
