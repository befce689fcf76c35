-- uses: judged_lines
SELECT
    delivery_id, line_number,
    f[1] AS transaction_id, f[2] AS price, f[3] AS date_of_transfer, f[4] AS postcode,
    f[5] AS property_type, f[6] AS old_new, f[7] AS duration, f[8] AS paon, f[9] AS saon,
    f[10] AS street, f[11] AS locality, f[12] AS town_city, f[13] AS district, f[14] AS county,
    f[15] AS ppd_category_type, f[16] AS record_status,
    'deliveries/' || delivery_id || '.csv' AS _source_file
FROM (
    SELECT delivery_id, line_number, [
        nullif(nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), ''), 'NULL')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS f
    FROM judged_lines
    WHERE well_formed
)
