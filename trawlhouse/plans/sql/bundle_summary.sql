-- uses: indall, ageall
SELECT (SELECT count(*) FROM mission_table) AS mission_rows, count(*) AS stnall_rows,
       (SELECT count(*) FROM indall) AS indall_rows, (SELECT count(*) FROM ageall) AS ageall_rows,
       (SELECT list(DISTINCT startyear ORDER BY startyear) FROM mission_table) AS years,
       (SELECT count(*) FROM (SELECT DISTINCT cruise FROM mission_table)) AS cruises,
       count(DISTINCT (startyear, serialnumber)) AS stations,
       round_even(min(longitudestart), 1) AS lon_min, round_even(max(longitudestart), 1) AS lon_max,
       round_even(min(latitudestart), 1) AS lat_min, round_even(max(latitudestart), 1) AS lat_max,
       count(*) FILTER (longitudestart IS NULL OR latitudestart IS NULL) AS missing_coordinates,
       list(DISTINCT commonname ORDER BY commonname) FILTER (commonname IS NOT NULL) AS species
FROM stnall
