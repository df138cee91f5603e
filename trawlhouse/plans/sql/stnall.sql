-- uses: mission_stations
SELECT coalesce(s.missiontype, c.missiontype) AS missiontype, coalesce(s.startyear, c.startyear) AS startyear,
       coalesce(s.platform, c.platform) AS platform, coalesce(s.missionnumber, c.missionnumber) AS missionnumber,
       coalesce(s.serialnumber, c.serialnumber) AS serialnumber, c.catchsampleid,
       s.* EXCLUDE (missiontype, startyear, platform, missionnumber, serialnumber),
       c.* EXCLUDE (missiontype, startyear, platform, missionnumber, serialnumber, catchsampleid)
FROM mission_stations AS s FULL JOIN catchsamples AS c
  ON (s.missiontype, s.startyear, s.platform, s.missionnumber, s.serialnumber)
     IS NOT DISTINCT FROM (c.missiontype, c.startyear, c.platform, c.missionnumber, c.serialnumber)
