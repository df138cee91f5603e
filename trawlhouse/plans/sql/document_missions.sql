-- uses: scan_missions
SELECT split_part(missionid, '_', 2)::BIGINT AS mission_seq, * EXCLUDE (missionid, doc_id) FROM scan_missions
