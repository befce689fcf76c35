-- uses: judged_lines
SELECT
    delivery_id, line_number, line_text,
    count(*) OVER file AS file_lines,
    count(*) FILTER (NOT well_formed) OVER file AS file_bad_lines
FROM judged_lines
WINDOW file AS (PARTITION BY delivery_id)
QUALIFY NOT well_formed
