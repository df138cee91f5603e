-- uses: mission_table
SELECT row_number() OVER (ORDER BY startyear, platformname, missionnumber, missiontype, platform)::INTEGER
           AS position, *
FROM mission_table
QUALIFY position <= 6
