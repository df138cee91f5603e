-- uses: source_times
SELECT missiontype, data_year, platform, delivery,
       m.moment AS modified_at, s.moment AS snapshot_at, c.moment AS checked_time,
       coalesce(greatest(m.moment, s.moment) > TIMESTAMP '2025-01-01', true) AS newer
FROM stored_manifest
LEFT JOIN source_times AS m ON m.text = last_modified
LEFT JOIN source_times AS s ON s.text = last_snapshot_time
LEFT JOIN source_times AS c ON c.text = checked_at
