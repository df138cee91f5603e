-- uses: named_fish
SELECT missiontype, startyear, platform, missionnumber, serialnumber, catchsampleid, specimenid, commonname,
       length, individualweight,
       individualweight / length ** 3 / median(individualweight / length ** 3) OVER species AS ratio
FROM named_fish
WHERE length > 0 AND individualweight > 0
WINDOW species AS (PARTITION BY commonname)
QUALIFY count(*) OVER species >= 10 AND (ratio > 3 OR ratio < 1 / 3)
