-- uses: indall, ageall
SELECT missionid, missiontype, startyear, platform, missionnumber, cruiseseriescode,
       (SELECT count(*) FROM stnall WHERE missionid = m.missionid) AS stnall_rows,
       (SELECT count(*) FROM indall WHERE missionid = m.missionid) AS indall_rows,
       (SELECT count(*) FROM ageall WHERE missionid = m.missionid) AS ageall_rows
FROM mission_table AS m
