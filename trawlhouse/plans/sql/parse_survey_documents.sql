-- uses: document_missions, document_stations, document_catches, scan_individuals, document_readings
WITH missions AS (FROM document_missions), fishstations AS (FROM document_stations),
     catchsamples AS (FROM document_catches), agedeterminations AS (FROM document_readings),
     individuals AS (SELECT * EXCLUDE (doc_id, readings) FROM scan_individuals)
SELECT * FROM {{indall}}
