-- Each species at each station, with the weight of its distinct samples.
SELECT {missiontype: missiontype, startyear: startyear, platform: platform, missionnumber: missionnumber,
        serialnumber: serialnumber} AS station,
       commonname, sum(catchweight) FILTER (catchweight > 0) AS kg
FROM (SELECT DISTINCT * FROM catchsamples WHERE commonname IS NOT NULL)
GROUP BY ALL
