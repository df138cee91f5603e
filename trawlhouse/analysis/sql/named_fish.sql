-- Each distinct individual once per species of its sample, with that sample's count and its own age.
WITH samples AS (
    SELECT (missiontype, startyear, platform, missionnumber, serialnumber, catchsampleid) AS catch_key,
           commonname, max(catchcount) AS catchcount
    FROM catchsamples WHERE commonname IS NOT NULL GROUP BY ALL
), ages AS (
    SELECT (missiontype, startyear, platform, missionnumber, serialnumber, catchsampleid, specimenid,
            agedeterminationid) AS reading, min(age) AS age
    FROM agedeterminations GROUP BY ALL
)
SELECT * EXCLUDE (reading), length > 0 AND length <= 3 AS plausible,
       try_cast(floor(round(length * 1000) / 10) AS INTEGER) AS length_cm
FROM (SELECT DISTINCT * FROM individuals)
JOIN samples
  ON catch_key IS NOT DISTINCT FROM (missiontype, startyear, platform, missionnumber, serialnumber, catchsampleid)
LEFT JOIN ages
  ON reading IS NOT DISTINCT FROM (missiontype, startyear, platform, missionnumber, serialnumber, catchsampleid,
                                   specimenid, coalesce(preferredagereading, 1))
