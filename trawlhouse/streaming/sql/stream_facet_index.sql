-- uses: station_table
SELECT facet, value, count(*) AS station_rows, min(stationstartdate) AS first_at, max(stationstartdate) AS last_at
FROM (SELECT unnest(['gear', 'gearcategory', 'icesarea', 'fdirarea']) AS facet,
             unnest([gear, gearcategory, icesarea, area::VARCHAR]) AS value, stationstartdate
      FROM station_table)
WHERE value IS NOT NULL
GROUP BY ALL
