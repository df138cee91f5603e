-- uses: valid_positions, station_species
WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY decade, cell_lon, cell_lat) AS stations
    FROM (SELECT DISTINCT station, (floor(startyear / 10) * 10)::INTEGER AS decade,
                 floor(lon)::INTEGER AS cell_lon, floor(lat)::INTEGER AS cell_lat
          FROM valid_positions)
), totals AS (
    SELECT decade, cell_lon, cell_lat, commonname, stations, count(*) AS present, sum(kg) AS catch_kg
    FROM cells JOIN station_species AS c ON c.station IS NOT DISTINCT FROM cells.station
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY decade, cell_lon, cell_lat ORDER BY present DESC, commonname)::INTEGER
              AS species_rank
FROM totals
