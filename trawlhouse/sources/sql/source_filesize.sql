-- uses: checked_documents
SELECT data_year AS dbyear, count(*) AS documents, sum(strlen(body))::DOUBLE AS filesize
FROM checked_documents
WHERE usable
GROUP BY ALL
