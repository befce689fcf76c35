-- uses: unmatched_sales
SELECT
    (SELECT count(*) FROM monthly_changes) AS total_rows,
    count(*) AS unmatched_rows,
    count(*) - count(postcode) AS null_postcodes,
    count(*) - count(paon) AS null_paon,
    count(*) - count(saon) AS null_saon
FROM unmatched_sales
