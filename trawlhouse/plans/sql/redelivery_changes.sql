WITH survey_documents AS (FROM redelivered_documents)
SELECT * FROM {{delivery_impact}}
