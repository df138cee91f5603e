-- uses: manifest_build, baseline_years
WITH sides AS (
    SELECT *, true AS is_stored FROM stored_manifest
    WHERE (missiontype, platform, delivery) IS DISTINCT FROM ('', '', '')
    UNION ALL BY NAME SELECT *, false AS is_stored FROM manifest_build
)
SELECT missiontype, data_year, platform, delivery, count(*) FILTER (is_stored) AS stored_rows,
       CASE WHEN stored_rows = 0 THEN 'added'
            WHEN bool_and(is_stored) THEN 'removed'
            WHEN stored_rows > 1 THEN 'repeated'
            WHEN count(DISTINCT [coalesce(last_modified, ''), coalesce(last_snapshot_code, ''),
                                 coalesce(last_snapshot_time, ''), coalesce(format_version, '')]) > 1 THEN 'modified'
            ELSE 'same' END AS change
FROM sides ANTI JOIN baseline_years USING (data_year)
GROUP BY missiontype, data_year, platform, delivery
