-- uses: stnall, indall, ageall
SELECT startyear, count(*) FILTER (fact = 1) AS stnall_rows, count(*) FILTER (fact = 2) AS indall_rows,
       count(*) FILTER (fact = 3) AS ageall_rows
FROM (SELECT startyear, 1 AS fact FROM stnall
      UNION ALL SELECT startyear, 2 FROM indall
      UNION ALL SELECT startyear, 3 FROM ageall)
GROUP BY ALL
