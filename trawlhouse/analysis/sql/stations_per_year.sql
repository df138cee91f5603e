-- uses: stnall
SELECT startyear, unnest(['Zero', 'Positive']) AS type, unnest([empty, total - empty]) AS n
FROM (SELECT startyear, count(DISTINCT (cruise, platformname, serialnumber)) AS total,
             count(DISTINCT (cruise, platformname, serialnumber)) FILTER (commonname IS NULL) AS empty
      FROM stnall WHERE cruise IS NOT NULL GROUP BY ALL)
