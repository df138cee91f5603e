-- uses: document_elements
WITH declared AS (
    SELECT 'mission/' || column_name AS name FROM (DESCRIBE missions)
    UNION ALL SELECT 'fishstation/' || column_name FROM (DESCRIBE fishstations)
    UNION ALL SELECT 'catchsample/' || column_name FROM (DESCRIBE catchsamples)
    UNION ALL SELECT 'individual/' || column_name FROM (DESCRIBE individuals)
    UNION ALL SELECT 'agedetermination/' || column_name FROM (DESCRIBE agedeterminations)
), counted AS (
    SELECT *, count(*) AS elements
    FROM (SELECT data_year, element AS level, unnest(map_keys(field)) AS field FROM document_elements)
    GROUP BY ALL
)
SELECT *, (level || '/' || field) IN (SELECT name FROM declared) AS declared FROM counted
