-- uses: scan_survey_levels
SELECT s.data_year, count(*) FILTER (s.usable) AS documents, count(*) FILTER (NOT s.usable) AS rejected,
       sum(COLUMNS('missions|stations|catches|individuals|readings'))::BIGINT, max(fetched_at) AS last_fetched_at
FROM scan_survey_levels AS s JOIN checked_documents USING (doc_id)
GROUP BY s.data_year
