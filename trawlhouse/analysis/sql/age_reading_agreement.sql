WITH fish AS (
    SELECT startyear, list(age ORDER BY age) AS ages, max(age) - min(age) AS spread,
           if(spread = 0, 0, stddev_samp(age) / avg(age)) AS variation
    FROM (SELECT DISTINCT * FROM agedeterminations WHERE age >= 0)
    GROUP BY missiontype, startyear, platform, missionnumber, serialnumber, catchsampleid, specimenid
    HAVING count(*) >= 2
), voted AS (
    SELECT *, [len([other FOR other IN ages IF other = age]) FOR age IN ages] AS votes FROM fish
)
SELECT startyear, ages[list_position(votes, list_max(votes))] AS modal_age, count(*) AS fish,
       sum(len(ages))::BIGINT AS readings, count(*) FILTER (spread = 0) AS agreeing,
       avg(variation) AS mean_variation, max(spread) AS max_spread
FROM voted
GROUP BY ALL
