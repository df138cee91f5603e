-- uses: document_missions, document_stations, document_catches, scan_individuals, document_readings
-- uses: source_filesize
WITH missions AS (FROM document_missions), fishstations AS (FROM document_stations),
     catchsamples AS (FROM document_catches), agedeterminations AS (FROM document_readings),
     individuals AS (SELECT * EXCLUDE (doc_id, readings) FROM scan_individuals)
SELECT dbyear AS startyear, coalesce(COLUMNS('_rows|_missions'), 0), filesize
FROM source_filesize LEFT JOIN {{fact_rows_per_year}} AS facts ON facts.startyear = dbyear
WHERE dbyear BETWEEN 1900 AND 2026
