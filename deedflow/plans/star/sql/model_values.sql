-- The number of rows of each value, as text, of each column of the model $1.
SELECT '$1' AS model, column_name, value, count(*) AS row_count
FROM (SELECT COLUMNS(*)::VARCHAR FROM $1)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, value
