-- uses: first_missions
SELECT table_name, column_name, try_cast(regexp_extract(text, '^\d{4}-\d\d-\d\d') AS DATE) AS date_value,
       count(*) AS row_count
FROM (SELECT 'mission', 'missionstartdate', missionstartdate FROM first_missions
      UNION ALL SELECT 'mission', 'missionstopdate', missionstopdate FROM first_missions
      UNION ALL SELECT 'agedetermination', 'readingdate', readingdate FROM agedeterminations
     ) AS texts (table_name, column_name, text)
GROUP BY ALL
