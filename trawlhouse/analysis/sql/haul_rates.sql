-- uses: station_table, station_species
-- Every bottom-trawl haul's rate for every species that its year caught, zeros included.
WITH hauls AS (
    SELECT struct_pack(missiontype, startyear, platform, missionnumber, serialnumber) AS station, startyear,
           max(distance) AS distance, min(icesarea) AS icesarea
    FROM station_table AS s
    WHERE gearcategory = 'Bottom trawls' AND s.distance > 0 AND s.icesarea IS NOT NULL
    GROUP BY ALL
)
SELECT startyear, icesarea, species.commonname, coalesce(kg, 0) / distance AS rate
FROM hauls
JOIN (SELECT DISTINCT station.startyear, commonname FROM station_species) AS species USING (startyear)
LEFT JOIN station_species AS c ON c.station IS NOT DISTINCT FROM hauls.station AND c.commonname = species.commonname
