-- uses: station_species
WITH present AS (SELECT *, count(*) OVER (PARTITION BY commonname) AS stations FROM station_species)
SELECT a.commonname AS species_a, b.commonname AS species_b, count(*) AS stations_both,
       a.stations AS stations_a, b.stations AS stations_b,
       count(*) / (a.stations + b.stations - count(*)) AS jaccard
FROM present AS a JOIN present AS b ON a.station IS NOT DISTINCT FROM b.station AND a.commonname < b.commonname
GROUP BY a.commonname, b.commonname, a.stations, b.stations
