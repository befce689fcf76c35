SELECT
    d.*,
    count(line_id) AS line_count,
    coalesce(string_agg(line_text || chr(10), '' ORDER BY line_id), '') AS content
FROM file_deliveries d
LEFT JOIN delivery_lines USING (delivery_id)
GROUP BY ALL
