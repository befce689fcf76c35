WITH published AS (
    SELECT * FROM annual_rows
    WHERE _source_file SIMILAR TO 'annual/\d{4}/pp-\d{4}\.csv' AND _source_file[8:11] = _source_file[16:19]
), files AS (
    SELECT DISTINCT _source_file AS path, _source_file[8:11] AS file_year FROM published
), candidates AS (
    SELECT '' AS arrival, * FROM price_paid_raw
    UNION ALL
    SELECT _source_file, * REPLACE (TIMESTAMP '2027-01-01' AS _loaded_at) FROM published
), dated AS (
    SELECT *, CASE
        WHEN day SIMILAR TO '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?'
            AND try_cast(day[:10] AS DATE) >= DATE '0001-01-01' THEN day[:4]
    END AS sale_year
    FROM (SELECT *, trim(date_of_transfer, ' ') AS day FROM candidates)
)
SELECT * EXCLUDE (arrival, day, sale_year)
FROM dated d
WHERE NOT EXISTS (FROM files WHERE path > arrival AND (file_year = sale_year OR path = d._source_file))
    AND NOT EXISTS (FROM published p WHERE p._source_file > arrival AND p.transaction_id = d.transaction_id)
