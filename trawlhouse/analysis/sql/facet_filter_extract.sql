-- uses: indall
SELECT missiontype, startyear, platform, missionnumber, serialnumber, catchsampleid, specimenid, missionid,
       cruise, cruiseseriescode, stationstartdate, longitudestart, latitudestart, icesarea, gearcategory,
       commonname, length, individualweight, sex, age
FROM indall
WHERE startyear BETWEEN 2000 AND 2025 AND gearcategory IN ('Bottom trawls', 'Pelagic trawls', 'Gillnets')
  AND icesarea IS NOT NULL AND longitudestart BETWEEN -25 AND 45 AND latitudestart BETWEEN 55 AND 80
  AND stationstartdate >= TIMESTAMP '2000-07-01'
