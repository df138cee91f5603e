-- uses: timed_stations
WITH pauses AS (
    SELECT platform, moment,
           epoch(moment - lag(moment) OVER (PARTITION BY platform ORDER BY moment)) / 3600 AS hours
    FROM (SELECT DISTINCT missiontype, startyear, platform, missionnumber, serialnumber, stationstartdate AS moment
          FROM timed_stations WHERE platform IS NOT NULL AND stationstartdate IS NOT NULL)
)
SELECT platform, min(moment) AS trip_start, max(moment) AS trip_end, count(*) AS stations
FROM (SELECT *, count(*) FILTER (hours > 48) OVER (PARTITION BY platform ORDER BY moment) AS trip FROM pauses)
GROUP BY platform, trip
