-- uses: timed_stations
SELECT s.missiontype, s.startyear, s.platform, s.missionnumber, s.serialnumber, catchsampleid,
       stationstartdate, gear, longitudestart, latitudestart, commonname, catchweight, catchcount
FROM timed_stations AS s JOIN catchsamples AS c
  ON (s.missiontype, s.startyear, s.platform, s.missionnumber, s.serialnumber)
     IS NOT DISTINCT FROM (c.missiontype, c.startyear, c.platform, c.missionnumber, c.serialnumber)
