-- The changes of value between the sales $1, given as (home, spelling, day), with their verdicts.
WITH sales AS (
    SELECT
        [coalesce(upper(regexp_replace(part, '[^A-Za-z0-9-]', '', 'g')), '') FOR part IN home] AS home,
        upper(regexp_replace(spelling, '[^A-Za-z0-9-]', '', 'g')) AS folded, spelling, day
    FROM $1
),
kept AS (
    -- The first part of a home is its flat, which may be empty.
    FROM sales WHERE day <= DATE '2027-01-01' AND folded != '' AND NOT list_contains(home[2:], '')
),
resales AS (
    SELECT
        home, day, year(day) * 12 + month(day) AS month_no, max(folded) AS arrived,
        lag(max(folded)) OVER (PARTITION BY home ORDER BY day) AS departed
    FROM kept GROUP BY home, day
),
changes AS (
    SELECT
        departed, arrived, count(DISTINCT home) AS homes, min(day) AS first_seen_on,
        floor(avg(month_no)) AS mean_month
    FROM resales WHERE departed != arrived GROUP BY ALL
),
periods AS (
    SELECT folded, min(day) AS began, max(day) AS ended FROM kept GROUP BY folded HAVING began < ended
),
spellings AS (
    SELECT folded, spelling FROM kept GROUP BY folded, spelling
    QUALIFY row_number() OVER (PARTITION BY folded ORDER BY count(*) DESC, spelling) = 1
)
SELECT
    (SELECT spelling FROM spellings WHERE folded = departed) AS old_$2,
    (SELECT spelling FROM spellings WHERE folded = arrived) AS new_$2,
    homes,
    homes_back,
    first_seen_on,
    later_share,
    homes >= 3 AND homes >= 4 * homes_back AND later_share > 0.5 OR coalesce(
        (SELECT ended FROM periods WHERE folded = departed)
        < (SELECT began FROM periods WHERE folded = arrived),
        false
    ) AS is_succession
FROM (
    SELECT
        *,
        (
            SELECT count(DISTINCT home) FROM resales AS r
            WHERE r.departed = c.arrived AND r.arrived = c.departed
        ) AS homes_back,
        (
            SELECT avg((r.arrived = c.arrived)::INT) FROM resales AS r
            WHERE r.departed = c.departed AND r.arrived IN (c.departed, c.arrived)
                AND month_no >= mean_month
        ) AS later_share
    FROM changes AS c
)
