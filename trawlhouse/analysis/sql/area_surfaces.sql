-- Each fishing area's surface on the sphere. Between two latitudes at which no edge ends or crosses another, a
-- polygon's edges lie side by side, and every second gap between them is inside.
WITH corners AS (
    SELECT poly_id, area_full, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM (SELECT *, unnest(rings) AS ring FROM area_polygons)
), edges AS (
    SELECT poly_id, area_full, radians(a.x) AS x, radians(a.y) AS y, (b.x - a.x) / (b.y - a.y) AS slope,
           radians(least(a.y, b.y)) AS south, radians(greatest(a.y, b.y)) AS north
    FROM corners WHERE a.y <> b.y
), latitudes AS (
    SELECT poly_id, unnest([south, north]) AS latitude FROM edges
    UNION
    SELECT poly_id, (f.x - e.x + e.slope * e.y - f.slope * f.y) / (e.slope - f.slope) AS latitude
    FROM edges AS e JOIN edges AS f USING (poly_id)
    WHERE e.slope < f.slope AND latitude > greatest(e.south, f.south) AND latitude < least(e.north, f.north)
), strips AS (
    SELECT poly_id, latitude AS low, lead(latitude) OVER (PARTITION BY poly_id ORDER BY latitude) AS high FROM latitudes
), sides AS (
    SELECT *, (low + high) / 2 AS middle, (high - low) / 2 AS half, x + slope * (middle - y) AS longitude
    FROM strips JOIN edges USING (poly_id) WHERE south <= low AND high <= north
)
SELECT area_full AS icesarea,
       2 * 6371 * 6371 * sum(side * (longitude * cos(middle) * sin(half)
                                     - slope * sin(middle) * (sin(half) - half * cos(half)))) AS km2
FROM (SELECT *, if(row_number() OVER (PARTITION BY poly_id, low ORDER BY longitude) % 2 = 0, 1, -1) AS side FROM sides)
GROUP BY ALL
