-- uses: answer_outcomes
SELECT missiontype, data_year, platform, delivery, count(*) OVER of_delivery AS responses, status, outcome,
       last_modified, last_snapshot_code, last_snapshot_time, format_version
FROM answer_outcomes
WINDOW of_delivery AS (PARTITION BY missiontype, data_year, platform, delivery)
QUALIFY row_number() OVER (of_delivery ORDER BY received_at DESC, response_id DESC) = 1
