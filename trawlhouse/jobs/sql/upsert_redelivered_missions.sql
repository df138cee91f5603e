-- uses: document_elements
WITH old_rows AS (
    SELECT 'missions' AS level, missiontype, startyear, platform, missionnumber FROM missions
    UNION ALL SELECT 'fishstations', missiontype, startyear, platform, missionnumber FROM fishstations
    UNION ALL SELECT 'catchsamples', missiontype, startyear, platform, missionnumber FROM catchsamples
    UNION ALL SELECT 'individuals', missiontype, startyear, platform, missionnumber FROM individuals
    UNION ALL SELECT 'agedeterminations', missiontype, startyear, platform, missionnumber FROM agedeterminations
), fates AS (
    SELECT level, startyear, if(EXISTS (
        FROM document_elements AS d
        WHERE d.element = 'mission' AND (d.missiontype, d.startyear, d.platform, d.missionnumber)
            IS NOT DISTINCT FROM (o.missiontype, o.startyear, o.platform, o.missionnumber)
    ), 'deleted', 'kept') AS fate
    FROM old_rows AS o
    UNION ALL SELECT element || 's', startyear, 'inserted' FROM document_elements
)
SELECT level, startyear, count(*) FILTER (fate = 'kept') AS kept, count(*) FILTER (fate = 'deleted') AS deleted,
       count(*) FILTER (fate = 'inserted') AS inserted, count(*) FILTER (fate <> 'deleted') AS rows_after
FROM fates
GROUP BY ALL
