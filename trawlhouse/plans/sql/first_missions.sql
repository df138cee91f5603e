-- The earliest row of each mission key.
SELECT * FROM missions
QUALIFY row_number() OVER (PARTITION BY missiontype, startyear, platform, missionnumber ORDER BY mission_seq) = 1
