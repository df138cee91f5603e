-- uses: mission_table, station_table
SELECT coalesce(m.missiontype, s.missiontype) AS missiontype, coalesce(m.startyear, s.startyear) AS startyear,
       coalesce(m.platform, s.platform) AS platform, coalesce(m.missionnumber, s.missionnumber) AS missionnumber,
       m.* EXCLUDE (missiontype, startyear, platform, missionnumber, purpose),
       s.* EXCLUDE (missiontype, startyear, platform, missionnumber)
FROM mission_table AS m FULL JOIN station_table AS s
  ON (m.missiontype, m.startyear, m.platform, m.missionnumber)
     IS NOT DISTINCT FROM (s.missiontype, s.startyear, s.platform, s.missionnumber)
