WITH taxa AS (
    SELECT unnest(regexp_extract_all(body, '(?s)<row>(.*?)</row>', 1)) AS taxon
    FROM reference_documents
    WHERE path = 'dataset/taxa' AND status = 200 AND regexp_matches(body, '</list>\s*$')
), synonyms AS (
    SELECT taxon, unnest(regexp_extract_all(taxon, '(?s)<synonym>(.*?)</synonym>', 1)) AS xml FROM taxa
)
SELECT nullif(regexp_extract(taxon, '<tsn>([^<]*)<', 1), '') AS tsn,
       nullif(regexp_extract(xml, '<language>([^<]*)<', 1), '') AS language,
       replace(regexp_extract(xml, '<name>([^<]*)<', 1), '&amp;', '&') AS name,
       nullif(regexp_extract(xml, '<preferred>([^<]*)<', 1), '') AS preferred
FROM synonyms
WHERE name <> ''
