-- uses: stnall
WITH facets (facet, number, text, label) AS (
    SELECT 'cruiseseries', cruiseseriescode, NULL::VARCHAR, name FROM cruise_series_index
    UNION SELECT 'missiontypename', NULL, missiontypename, NULL FROM mission_table
    UNION SELECT 'cruise', NULL, cruise, NULL FROM mission_table
    UNION SELECT 'year', startyear, NULL, NULL FROM mission_table
    UNION SELECT 'commonname', NULL, commonname, NULL FROM stnall
    UNION SELECT 'platformname', NULL, platformname, NULL FROM stnall
    UNION SELECT 'serialnumber', serialnumber, NULL, NULL FROM stnall
    UNION SELECT 'gear', NULL, gear, NULL FROM stnall
    UNION SELECT 'gearcategory', NULL, gearcategory, NULL FROM stnall
    UNION SELECT 'icesarea', NULL, icesarea, NULL FROM stnall
    UNION SELECT 'fdirarea', area, NULL, NULL FROM stnall
)
SELECT facet, row_number() OVER (PARTITION BY facet ORDER BY number, text, label NULLS LAST) AS position,
       coalesce(text, number::VARCHAR) AS value, label
FROM facets
WHERE value IS NOT NULL
