WITH RECURSIVE signals AS (
    SELECT DISTINCT platform, callsignal FROM missions WHERE platform IS NOT NULL
), reached (origin, platform) AS (
    SELECT platform, platform FROM signals
    UNION SELECT origin, b.platform
    FROM reached JOIN signals AS a USING (platform) JOIN signals AS b ON a.callsignal = b.callsignal
), members AS (
    SELECT platform, min(origin) AS vessel_group FROM reached GROUP BY ALL
)
SELECT * FROM members JOIN (
    SELECT vessel_group, count(DISTINCT platform) AS group_platforms,
           count(DISTINCT (missiontype, startyear, platform, missionnumber)) AS group_missions,
           min(startyear) AS first_year, max(startyear) AS last_year
    FROM members JOIN missions USING (platform) GROUP BY ALL
) USING (vessel_group)
