-- uses: register_rows
SELECT code, field['name'] AS gearname,
       CASE WHEN code IS NULL OR length(code) <> 4 OR prefix BETWEEN 60 AND 90 THEN 'Other'
            WHEN prefix IN (10, 11) THEN 'Water samplers'
            WHEN prefix IN (20, 21) THEN 'Plankton nets'
            WHEN prefix = 22 THEN 'Pumps'
            WHEN prefix = 23 THEN 'Tow nets'
            WHEN prefix IN (24, 44) THEN 'Scrapes'
            WHEN prefix = 25 THEN 'Grabs'
            WHEN prefix BETWEEN 30 AND 33 THEN 'Bottom trawls'
            WHEN prefix = 34 THEN 'Other trawls'
            WHEN prefix = 35 THEN 'Pelagic trawls'
            WHEN prefix IN (36, 37) THEN 'Seines'
            WHEN prefix IN (40, 41) THEN 'Gillnets'
            WHEN prefix IN (42, 43, 53) THEN 'Traps'
            WHEN prefix BETWEEN 50 AND 52 THEN 'Hooks'
            ELSE left(code, 2) END AS gearcategory,
       field['description'] AS description
FROM (SELECT field, field['code'] AS code, try_cast(regexp_extract(code, '^\d\d') AS INTEGER) AS prefix
      FROM register_rows WHERE path = 'dataset/equipment')
