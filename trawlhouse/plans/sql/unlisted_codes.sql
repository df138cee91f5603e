-- uses: code_index, gear_index, taxa_index
WITH used AS (
    SELECT startyear, unnest(['nation', 'stationtype', 'haulvalidity', 'gear']) AS column_name,
           unnest([nation, stationtype, haulvalidity, gear]) AS code
    FROM fishstations
    UNION ALL SELECT startyear, unnest(['catchcategory', 'sampletype', 'samplerecipient']),
                     unnest([catchcategory, sampletype, samplerecipient])
    FROM catchsamples
    UNION ALL SELECT startyear, unnest(['sex', 'maturationstage', 'fat']), unnest([sex, maturationstage, fat])
    FROM individuals
), listed AS (
    SELECT reftable AS column_name, code FROM code_index
    UNION SELECT 'gear', code FROM gear_index
    UNION SELECT 'catchcategory', tsn FROM taxa_index
)
SELECT column_name, code, count(*) AS row_count, min(startyear) AS first_year, max(startyear) AS last_year
FROM used ANTI JOIN listed USING (column_name, code)
WHERE code IS NOT NULL
GROUP BY ALL
