-- uses: indall, ageall
SELECT startyear,
       count(*) FILTER (fact = 'mission') AS mission_rows, count(*) FILTER (fact = 'stnall') AS stnall_rows,
       count(*) FILTER (fact = 'indall') AS indall_rows, count(*) FILTER (fact = 'ageall') AS ageall_rows,
       count(*) FILTER (fact = 'mission' AND enriched) AS series_missions,
       count(*) FILTER (fact = 'stnall' AND enriched) AS located_rows
FROM (SELECT 'mission' AS fact, startyear, regexp_matches(cruiseseriescode, '\d') AS enriched FROM mission_table
      UNION ALL SELECT 'stnall', startyear, icesarea IS NOT NULL FROM stnall
      UNION ALL SELECT 'indall', startyear, NULL FROM indall
      UNION ALL SELECT 'ageall', startyear, NULL FROM ageall)
GROUP BY startyear
