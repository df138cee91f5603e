-- The stored years without any change signal.
SELECT data_year, min(checked_at) AS first_check
FROM stored_manifest
GROUP BY ALL
HAVING count(last_modified) + count(last_snapshot_code) + count(last_snapshot_time) = 0
