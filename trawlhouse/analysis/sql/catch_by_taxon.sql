-- uses: taxa_index
SELECT startyear, catchcategory,
       (SELECT first(name ORDER BY preferred IS DISTINCT FROM 'true', name) FROM taxa_index
        WHERE tsn = catchcategory AND language = 'Scientific') AS scientific_name,
       (SELECT first(name ORDER BY preferred IS DISTINCT FROM 'true', name) FROM taxa_index
        WHERE tsn = catchcategory AND language = 'English') AS english_name,
       samples, catch_kg
FROM (SELECT startyear, catchcategory, count(*) AS samples, sum(catchweight) FILTER (catchweight > 0) AS catch_kg
      FROM (SELECT DISTINCT * FROM catchsamples) GROUP BY ALL)
