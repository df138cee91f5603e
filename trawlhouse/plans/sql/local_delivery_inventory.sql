-- uses: first_missions
SELECT DISTINCT missiontypename AS missiontype, startyear AS data_year,
       coalesce(platformname, 'NA') || '_' || coalesce(platform, 'NA') AS platform,
       missionnumber::VARCHAR AS delivery, NULL::VARCHAR AS last_modified, NULL::VARCHAR AS last_snapshot_code,
       NULL::VARCHAR AS last_snapshot_time, NULL::VARCHAR AS format_version, '2026-09-01T12:00:00Z' AS checked_at
FROM first_missions
