-- uses: valid_positions
WITH sites AS (
    SELECT startyear, lon, lat, count(DISTINCT station) AS stations FROM valid_positions GROUP BY ALL
), pairs AS (
    SELECT a.*, if(b.startyear < a.startyear, 2 * 6371 * asin(sqrt(sin(radians(a.lat - b.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2)), NULL) AS km
    FROM sites AS a JOIN sites AS b ON b.lat BETWEEN a.lat - 0.2 AND a.lat + 0.2
)
SELECT startyear, lon AS longitudestart, lat AS latitudestart, stations, min(km) FILTER (km <= 20) AS nearest_km
FROM pairs
GROUP BY ALL
