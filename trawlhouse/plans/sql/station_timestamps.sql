-- uses: timed_stations
SELECT missiontype, startyear, platform, missionnumber, serialnumber, stationstartdate, stationstopdate
FROM timed_stations
