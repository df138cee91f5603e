-- uses: document_elements
SELECT data_year || '_' || row_number() OVER (PARTITION BY data_year ORDER BY doc_id, place) AS missionid,
       doc_id, missiontype, startyear, platform, missionnumber,
       field['missiontypename'] AS missiontypename, field['callsignal'] AS callsignal,
       field['platformname'] AS platformname, field['cruise'] AS cruise,
       field['missionstartdate'] AS missionstartdate, field['missionstopdate'] AS missionstopdate,
       field['purpose'] AS purpose
FROM document_elements
WHERE element = 'mission'
