-- uses: timed_stations
-- The station rows whose position can be true.
SELECT *, struct_pack(missiontype, startyear, platform, missionnumber, serialnumber) AS station,
       longitudestart AS lon, latitudestart AS lat
FROM timed_stations
WHERE abs(lon) <= 180 AND abs(lat) <= 90 AND NOT (lon = 0 AND lat = 0)
