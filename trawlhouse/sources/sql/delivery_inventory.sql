-- uses: listed_values
WITH pages AS (SELECT DISTINCT * FROM listed_values)
SELECT DISTINCT d.missiontype, d.data_year, d.platform, d.value AS delivery
FROM pages AS t
JOIN pages AS y ON y.listing_level = 1 AND y.missiontype = t.value AND regexp_full_match(y.value, '\d+')
JOIN pages AS p ON p.listing_level = 2 AND p.missiontype = y.missiontype
                   AND p.data_year = try_cast(y.value AS INTEGER)
JOIN pages AS d ON d.listing_level = 3 AND d.missiontype = p.missiontype AND d.data_year = p.data_year
                   AND d.platform = p.value
WHERE t.listing_level = 0 AND d.data_year BETWEEN 1900 AND 2026
