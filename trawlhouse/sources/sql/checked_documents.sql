-- Each document once. Without an XML parser, a body that ends with its root counts as well-formed.
SELECT DISTINCT *, coalesce(regexp_matches(body, '(</missions>|<missions[^>]*/>)\s*$'), false) AS usable
FROM survey_documents
