-- uses: located_stations, gear_index
SELECT s.* REPLACE (try_cast(trunc(try_cast(trim(area) AS DOUBLE)) AS INTEGER) AS area), gearname, gearcategory
FROM located_stations AS s LEFT JOIN gear_index AS g ON s.gear IS NOT DISTINCT FROM g.code
