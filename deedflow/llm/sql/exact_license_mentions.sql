-- The columns of license_notices that count the exact mentions of four licences.
WITH phrases(phrase, label) AS (
    VALUES
        (['gnu', 'general', 'public', 'license'], 'gpl'),
        (['apache', 'license'], 'apache'),
        (['cc', 'by'], 'cc-by'),
        (['mit', 'license'], 'mit')
),
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
mentions AS (
    SELECT row_no, label, unnest(
        [place FOR place IN range(len(words)) IF words[place + 1:place + len(phrase)] = phrase]
    ) AS word
    FROM texts, phrases
)
SELECT
    doc_id,
    any_value(len(words)) AS n_words,
    count(word) AS n_base,
    min(word) AS first_word,
    max(word) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN mentions USING (row_no)
GROUP BY row_no, doc_id
