WITH days AS (
    SELECT transaction_id, _source_file, date_of_transfer AS date_text, regexp_replace(
        trim(date_of_transfer, ' '), '[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?$', ''
    ) AS day
    FROM price_paid_raw
    WHERE date_of_transfer IS NOT NULL
), readings AS (
    SELECT
        *,
        if(day SIMILAR TO '\d{4}-\d\d-\d\d' AND has_year, try_cast(day AS DATE), NULL) AS iso,
        if(slashed AND has_year, try_strptime(day, '%d/%m/%Y')::DATE, NULL) AS day_first,
        if(slashed AND has_year, try_strptime(day, '%m/%d/%Y')::DATE, NULL) AS month_first,
        if(named AND has_year, try_strptime(day, '%d-%b-%Y')::DATE, NULL) AS by_name
    FROM (
        SELECT
            *,
            day NOT LIKE '%0000%' AS has_year,
            day SIMILAR TO '\d\d/\d\d/\d{4}' AS slashed,
            day SIMILAR TO '\d\d-[A-Za-z]{3}-\d{4}' AS named
        FROM days
    )
)
SELECT
    transaction_id, _source_file, date_text,
    coalesce(day_first, month_first, by_name) AS date_of_transfer,
    CASE
        WHEN day_first IS NOT NULL THEN 'dd/MM/yyyy'
        WHEN month_first IS NOT NULL THEN 'MM/dd/yyyy'
        WHEN by_name IS NOT NULL THEN 'dd-MMM-yyyy'
    END AS date_format,
    coalesce(day_first != month_first, false) AS ambiguous
FROM readings
WHERE iso IS NULL
