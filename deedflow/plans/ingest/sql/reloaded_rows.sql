-- The staged rows $2 of the gated deliveries $1, followed a day later by those of the first change
-- file and of the annual file of 2025.
WITH requests (turn, path) AS (
    SELECT 1, first(s3_path ORDER BY fetched_at, delivery_id) FROM $1 WHERE landed AND file_type = 'MONTHLY'
    UNION ALL
    SELECT 2, 'annual/2025/pp-2025.csv'
)
SELECT * FROM $2
UNION ALL
SELECT s.* REPLACE ((SELECT max(step) FROM $2) + turn AS step, TIMESTAMP '2027-01-02' AS _loaded_at)
FROM $2 s
JOIN requests ON path = _source_file
WHERE s.step = (SELECT min(step) FROM $2 WHERE _source_file = path)
