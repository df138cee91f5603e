-- The rows of the readable register documents, each with a map of its fields.
SELECT path, lang, map_from_entries([
    (regexp_extract(f, '\w+'),
     regexp_extract(f, '>([^<]*)<', 1).replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&'))
    FOR f IN regexp_extract_all(xml, '<\w+/>|<\w+>[^<]*</')]) AS field
FROM (SELECT path, lang, unnest(regexp_extract_all(body, '(?s)<row>(.*?)</row>', 1)) AS xml
      FROM reference_documents
      WHERE status = 200 AND regexp_matches(body, '</list>\s*$') AND path <> 'dataset/taxa')
