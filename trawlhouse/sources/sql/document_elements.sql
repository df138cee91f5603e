-- uses: checked_documents
-- Every level element with its ancestors' keys and a map of its attributes and fields.
WITH pieces AS (
    SELECT doc_id, data_year, unnest(parts) AS xml, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, data_year, string_split(regexp_replace(
              body, '<(mission|fishstation|catchsample|individual|agedetermination)\b', chr(1) || '\1', 'g'
          ), chr(1))[2:] AS parts
          FROM checked_documents WHERE usable)
), elements AS (
    SELECT doc_id, data_year, place, regexp_extract(xml, '\w+') AS element, map_from_entries([
        (regexp_extract(f, '\w+'),
         if(f ^@ '<', regexp_extract(f, '>([^<]*)<', 1), split_part(f, '"', 2))
             .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&').nullif(''))
        FOR f IN regexp_extract_all(split_part(xml, '>', 1), '\w+="[^"]*"')
                 || regexp_extract_all(xml, '<\w+/>|<\w+>[^<]*</')]) AS field
    FROM pieces
), inherited AS (
    SELECT *,
        last_value(if(element = 'mission', [field['missiontype'], field['startyear'], field['platform'],
                                            field['missionnumber']], NULL) IGNORE NULLS) OVER so_far AS m,
        last_value(if(element = 'fishstation', [field['serialnumber']], NULL) IGNORE NULLS) OVER so_far AS s,
        last_value(if(element = 'catchsample', [field['catchsampleid']], NULL) IGNORE NULLS) OVER so_far AS c,
        last_value(if(element = 'individual', [field['specimenid']], NULL) IGNORE NULLS) OVER so_far AS i
    FROM elements
    WINDOW so_far AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, data_year, place, element, field,
       m[1] AS missiontype, try_cast(m[2] AS INTEGER) AS startyear, m[3] AS platform,
       try_cast(m[4] AS BIGINT) AS missionnumber, try_cast(s[1] AS BIGINT) AS serialnumber,
       try_cast(c[1] AS BIGINT) AS catchsampleid, try_cast(i[1] AS BIGINT) AS specimenid
FROM inherited
