-- uses: valid_positions
WITH legs AS (
    SELECT *, epoch(moment - lag(moment) OVER track) / 3600 AS hours,
           2 * 6371 * asin(sqrt(sin(radians(lat - lag(lat) OVER track) / 2) ** 2 + cos(radians(lat))
               * cos(radians(lag(lat) OVER track)) * sin(radians(lon - lag(lon) OVER track) / 2) ** 2)) AS km
    FROM (SELECT DISTINCT station.*, stationstartdate AS moment, lon, lat
          FROM valid_positions WHERE stationstartdate IS NOT NULL)
    WINDOW track AS (PARTITION BY missiontype, startyear, platform, missionnumber
                     ORDER BY moment, serialnumber NULLS LAST, lon, lat)
)
SELECT missiontype, startyear, platform, missionnumber, count(*) AS visits,
       min(moment) AS first_at, max(moment) AS last_at, coalesce(sum(km), 0) AS track_km,
       coalesce(max(km), 0) AS longest_leg_km, count(*) FILTER (km > 1 + 40 * hours) AS fast_legs
FROM legs
GROUP BY ALL
