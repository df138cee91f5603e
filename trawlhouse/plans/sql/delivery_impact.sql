-- uses: document_missions, document_stations, document_catches, scan_individuals, document_readings
WITH contents (level, side, content) AS (
    SELECT 'missions', 'old', to_json(t) FROM (SELECT * EXCLUDE (mission_seq) FROM missions) AS t
    UNION ALL SELECT 'fishstations', 'old', to_json(t) FROM fishstations AS t
    UNION ALL SELECT 'catchsamples', 'old', to_json(t) FROM catchsamples AS t
    UNION ALL SELECT 'individuals', 'old', to_json(t) FROM individuals AS t
    UNION ALL SELECT 'agedeterminations', 'old', to_json(t) FROM agedeterminations AS t
    UNION ALL SELECT 'missions', 'new', to_json(t) FROM (SELECT * EXCLUDE (mission_seq) FROM document_missions) AS t
    UNION ALL SELECT 'fishstations', 'new', to_json(t) FROM document_stations AS t
    UNION ALL SELECT 'catchsamples', 'new', to_json(t) FROM document_catches AS t
    UNION ALL SELECT 'individuals', 'new', to_json(t)
    FROM (SELECT * EXCLUDE (doc_id, readings) FROM scan_individuals) AS t
    UNION ALL SELECT 'agedeterminations', 'new', to_json(t) FROM document_readings AS t
), compared AS (
    SELECT level, content ->> ['missiontype', 'startyear', 'platform', 'missionnumber'] AS mission,
           count(*) FILTER (side = 'old') AS before, count(*) FILTER (side = 'new') AS after
    FROM contents
    GROUP BY level, content
    QUALIFY sum(after) OVER (PARTITION BY mission) > 0
)
SELECT level, mission[2]::INTEGER AS startyear, sum(least(before, after))::BIGINT AS unchanged,
       sum(greatest(before - after, 0))::BIGINT AS removed, sum(greatest(after - before, 0))::BIGINT AS added
FROM compared
GROUP BY ALL
