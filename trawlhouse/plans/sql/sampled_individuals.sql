-- uses: stnall
-- Every individual with each station row of its sample that names a species.
SELECT s.* EXCLUDE (stationcomment, catchcomment),
       i.* EXCLUDE (missiontype, startyear, platform, missionnumber, serialnumber, catchsampleid)
FROM stnall AS s JOIN individuals AS i
  ON (s.missiontype, s.startyear, s.platform, s.missionnumber, s.serialnumber, s.catchsampleid)
     IS NOT DISTINCT FROM (i.missiontype, i.startyear, i.platform, i.missionnumber, i.serialnumber, i.catchsampleid)
WHERE commonname IS NOT NULL
