-- The trimmed values that each listing page gives for its level's field.
SELECT listing_level, missiontype, data_year, platform,
       unnest([trim(text.replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&'), E' \t\r\n')
               FOR text IN regexp_extract_all(body, 'element name="' || field || '">([^<]*)<', 1)]) AS value
FROM (SELECT *, ['missiontypename', 'year', 'platformpath', 'delivery'][listing_level + 1] AS field
      FROM listing_documents)
