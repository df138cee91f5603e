-- uses: answer_outcomes, baseline_years
SELECT response_id, missiontype, data_year, platform, delivery, received_at,
       CASE WHEN outcome = 'unavailable' AND count(checked_at) > 0 THEN 'gone'
            WHEN outcome = 'available' AND count(checked_at) = 0 THEN 'new'
            WHEN outcome = 'available' AND NOT bool_or(
                coalesce(a.last_modified, '') = coalesce(s.last_modified, '')
                AND coalesce(a.last_snapshot_code, '') = coalesce(s.last_snapshot_code, '')
                AND coalesce(a.last_snapshot_time, '') = coalesce(s.last_snapshot_time, '')
                AND coalesce(a.format_version, '') = coalesce(s.format_version, '')) THEN 'modified' END AS alert
FROM answer_outcomes AS a LEFT JOIN stored_manifest AS s USING (missiontype, data_year, platform, delivery)
WHERE data_year NOT IN (SELECT data_year FROM baseline_years)
GROUP BY response_id, missiontype, data_year, platform, delivery, received_at, outcome
HAVING alert IS NOT NULL
