-- uses: timed_stations
-- Stations with the first polygon that holds them, by counting the edges that a ray from them crosses.
WITH placed AS (
    SELECT *, if(longitudestart + latitudestart IS NULL, 0, longitudestart) AS x,
              if(longitudestart + latitudestart IS NULL, 0, latitudestart) AS y
    FROM timed_stations
), edges AS (
    SELECT poly_id, area_full, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM (SELECT poly_id, area_full, unnest(rings) AS ring FROM area_polygons)
), holders AS (
    SELECT p.x, p.y, poly_id, area_full
    FROM (SELECT DISTINCT x, y FROM placed) AS p
    JOIN edges ON p.y BETWEEN least(a.y, b.y) AND greatest(a.y, b.y)
    GROUP BY ALL
    HAVING count(*) FILTER ((a.y > p.y) <> (b.y > p.y)
                            AND p.x < a.x + (b.x - a.x) * (p.y - a.y) / (b.y - a.y)) % 2 = 1
        OR bool_or((b.x - a.x) * (p.y - a.y) = (b.y - a.y) * (p.x - a.x)
                   AND p.x BETWEEN least(a.x, b.x) AND greatest(a.x, b.x))
)
SELECT * EXCLUDE (x, y)
FROM placed
LEFT JOIN (SELECT x, y, arg_min(area_full, poly_id) AS icesarea FROM holders GROUP BY ALL) USING (x, y)
