-- uses: indall, ageall
WITH yearly AS (
    SELECT 'mission' AS table_name, count(COLUMNS(*)) FROM mission_table GROUP BY mission_table.startyear
    UNION ALL BY NAME SELECT 'stnall' AS table_name, count(COLUMNS(*)) FROM stnall GROUP BY stnall.startyear
    UNION ALL BY NAME SELECT 'indall' AS table_name, count(COLUMNS(*)) FROM indall GROUP BY indall.startyear
    UNION ALL BY NAME SELECT 'ageall' AS table_name, count(COLUMNS(*)) FROM ageall GROUP BY ageall.startyear
)
SELECT table_name, column_name, sum(filled)::BIGINT AS filled_rows, sum(filled) > 0 AS kept,
       count(*) FILTER (filled = 0) AS empty_years
FROM (UNPIVOT yearly ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE filled)
GROUP BY ALL
