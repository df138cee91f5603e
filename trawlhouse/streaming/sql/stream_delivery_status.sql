-- uses: answer_outcomes
SELECT missiontype, data_year, platform, delivery, response_id, received_at, status, outcome,
       last_modified, last_snapshot_code, last_snapshot_time, format_version
FROM answer_outcomes
QUALIFY row_number() OVER (PARTITION BY missiontype, data_year, platform, delivery
                           ORDER BY received_at DESC, response_id DESC) = 1
