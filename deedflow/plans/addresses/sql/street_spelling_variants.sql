-- uses: stg_price_paid
-- DuckDB counts edits in bytes, so the characters of each pair are first mapped to single bytes.
WITH spellings AS (
    SELECT postcode, translate(street, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS street,
        count(*) AS n
    FROM stg_price_paid
    WHERE postcode != '' AND street IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT a.postcode, a.street, b.street AS suggested_street, a.n AS street_rows, b.n AS suggested_rows,
        array_to_string(list_distinct(string_split(a.street || b.street, '')), '') AS letters,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM spellings a JOIN spellings b ON a.postcode = b.postcode AND b.n > a.n
)
SELECT
    postcode, street, suggested_street,
    levenshtein(translate(street, letters, bytes), translate(suggested_street, letters, bytes))::INT AS edits,
    street_rows, suggested_rows
FROM pairs
WHERE edits <= 2
QUALIFY row_number() OVER (
    PARTITION BY postcode, street ORDER BY suggested_rows DESC, edits, suggested_street
) = 1
