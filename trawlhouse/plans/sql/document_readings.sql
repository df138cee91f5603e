-- uses: document_elements
SELECT missiontype, startyear, platform, missionnumber, serialnumber, catchsampleid, specimenid,
       try_cast(field['agedeterminationid'] AS BIGINT) AS agedeterminationid,
       try_cast(field['age'] AS INTEGER) AS age,
       field['readability'] AS readability, field['readingdate'] AS readingdate
FROM document_elements
WHERE element = 'agedetermination'
