-- The table $1 without its rows.
SELECT * FROM $1 WHERE false
