-- uses: stnall
SELECT (4 - bit_count(grouping(startyear, icesarea, gearcategory, commonname)))::INTEGER AS depth,
       startyear, icesarea, gearcategory, commonname, count(*) AS samples,
       count(DISTINCT (missiontype, startyear, platform, missionnumber, serialnumber)) AS stations,
       sum(catchweight) FILTER (catchweight > 0) AS catch_kg
FROM stnall
WHERE commonname IS NOT NULL
GROUP BY ROLLUP (startyear, icesarea, gearcategory, commonname)
