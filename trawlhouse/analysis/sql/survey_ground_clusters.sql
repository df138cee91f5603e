-- uses: valid_positions
WITH RECURSIVE cells AS (
    SELECT *, row_number() OVER (ORDER BY startyear, cell_x, cell_y) AS id
    FROM (SELECT startyear, floor(lon * 4)::INTEGER AS cell_x, floor(lat * 8)::INTEGER AS cell_y,
                 count(DISTINCT station) AS stations
          FROM valid_positions GROUP BY ALL)
), touching AS (
    SELECT a.id AS here, b.id AS there
    FROM (SELECT *, cell_x + unnest([-1, 0, 1]) AS next_x FROM cells) AS a
    JOIN cells AS b ON a.startyear = b.startyear AND a.next_x = b.cell_x AND abs(a.cell_y - b.cell_y) <= 1
), reached (origin, id) AS (
    SELECT here, here FROM touching GROUP BY here HAVING min(there) = here
    UNION SELECT origin, there FROM reached JOIN touching ON here = id WHERE there > origin
)
SELECT c.* EXCLUDE (id), g.cell_x AS ground_x, g.cell_y AS ground_y,
       count(*) OVER (PARTITION BY ground) AS ground_cells
FROM cells AS c
JOIN (SELECT id, min(origin) AS ground FROM reached GROUP BY id) USING (id)
JOIN cells AS g ON g.id = ground
