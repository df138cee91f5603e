-- uses: indall, source_filesize
SELECT count(DISTINCT (missionid, startyear, serialnumber)) AS nstations,
       min(stationstartdate) AS date_min, max(stationstartdate) AS date_max,
       (SELECT count(*) FROM indall) AS nmeasured,
       (SELECT sum(filesize) / 1e9 FROM source_filesize) AS filesize_gb
FROM stnall
