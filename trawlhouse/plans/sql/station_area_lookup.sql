-- uses: located_stations
SELECT missiontype, startyear, platform, missionnumber, serialnumber, longitudestart, latitudestart, icesarea
FROM located_stations
