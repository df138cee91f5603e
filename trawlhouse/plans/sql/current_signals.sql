-- uses: manifest_build, source_times
-- The later of the two signal times of each available delivery.
SELECT data_year, greatest(m.moment, s.moment) AS signal
FROM manifest_build
LEFT JOIN source_times AS m ON m.text = last_modified
LEFT JOIN source_times AS s ON s.text = last_snapshot_time
