-- uses: document_elements
WITH owned AS (
    SELECT *, count(*) FILTER (element <> 'agedetermination') OVER (PARTITION BY doc_id ORDER BY place) AS owner
    FROM document_elements
)
SELECT doc_id, missiontype, startyear, platform, missionnumber, serialnumber, catchsampleid, specimenid,
       try_cast(field['length'] AS DOUBLE) AS length,
       try_cast(field['individualweight'] AS DOUBLE) AS individualweight,
       field['sex'] AS sex, field['maturationstage'] AS maturationstage, field['fat'] AS fat,
       try_cast(field['preferredagereading'] AS BIGINT) AS preferredagereading,
       count(*) OVER (PARTITION BY doc_id, owner) - 1 AS readings
FROM owned
QUALIFY element = 'individual'
