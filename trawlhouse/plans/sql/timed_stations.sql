-- Stations whose date and time texts are merged into timestamps.
SELECT * EXCLUDE (stationstarttime, stationstoptime, start_text, stop_text, shape) REPLACE (
    if(regexp_full_match(start_text, shape), try_strptime(start_text, '%Y-%m-%dZ %H:%M:%S'), NULL)
        AS stationstartdate,
    if(regexp_full_match(stop_text, shape), try_strptime(stop_text, '%Y-%m-%dZ %H:%M:%S'), NULL)
        AS stationstopdate)
FROM (SELECT *, '\d{4}-\d\d-\d\dZ ([01]\d|2[0-3]):[0-5]\d:[0-5]\d' AS shape,
             stationstartdate || ' ' || left(coalesce(stationstarttime, '00:00:00'), 8) AS start_text,
             stationstopdate || ' ' || left(coalesce(stationstoptime, '00:00:00'), 8) AS stop_text
      FROM fishstations)
