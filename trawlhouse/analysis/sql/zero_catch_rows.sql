-- uses: stnall
SELECT missiontype, startyear, platform, missionnumber, serialnumber, catchsampleid, missionid, cruise,
       platformname, stationstartdate, longitudestart, latitudestart, icesarea, gear, gearcategory
FROM stnall
WHERE commonname IS NULL
