-- uses: mission_table
WITH members AS (
    SELECT (missiontype, startyear, platform, missionnumber) AS mission, startyear,
           unnest(list_distinct(try_cast(string_split(cruiseseriescode, ',') AS BIGINT[]))) AS code
    FROM mission_table
), sampled AS (
    SELECT (missiontype, startyear, platform, missionnumber) AS mission, count(DISTINCT [serialnumber]) AS n
    FROM fishstations GROUP BY ALL
), caught AS (
    SELECT (missiontype, startyear, platform, missionnumber) AS mission, sum(catchweight) AS kg
    FROM (SELECT DISTINCT * FROM catchsamples WHERE catchweight > 0) GROUP BY ALL
)
SELECT code AS cruiseseriescode, startyear, name, count(*) AS missions,
       coalesce(sum(n), 0)::BIGINT AS stations, sum(kg) AS catch_kg
FROM members
JOIN (SELECT DISTINCT cruiseseriescode AS code, name FROM cruise_series_index) USING (code)
LEFT JOIN sampled ON sampled.mission IS NOT DISTINCT FROM members.mission
LEFT JOIN caught ON caught.mission IS NOT DISTINCT FROM members.mission
GROUP BY ALL
