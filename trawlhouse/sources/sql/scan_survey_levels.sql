-- uses: document_elements
SELECT doc_id, d.data_year, usable,
       count(*) FILTER (element = 'mission') AS missions,
       count(*) FILTER (element = 'fishstation') AS stations,
       count(*) FILTER (element = 'catchsample') AS catches,
       count(*) FILTER (element = 'individual') AS individuals,
       count(*) FILTER (element = 'agedetermination') AS readings
FROM checked_documents AS d LEFT JOIN document_elements USING (doc_id)
GROUP BY ALL
