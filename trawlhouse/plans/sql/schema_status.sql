WITH required (name, fields) AS (VALUES
    ('mission', ['missionid', 'missiontypename', 'startyear', 'platformname', 'platform', 'missionnumber']),
    ('stnall', ['missionid', 'startyear']), ('indall', ['missionid', 'startyear']),
    ('ageall', ['missionid', 'startyear']), ('filesize', ['dbyear', 'filesize']),
    ('metadata', ['timestart', 'timeend']), ('csindex', [])
), stores AS (
    SELECT store_id, schema_version,
           flatten([[t.name] || [t.name || '.' || f FOR f IN coalesce(t.fields, [])] FOR t IN stored_tables]) AS has
    FROM store_catalogs
), gaps AS (
    SELECT *, (SELECT list_sort(flatten(list(CASE
                   WHEN list_contains(has, name)
                   THEN [name || '.' || f FOR f IN fields IF NOT list_contains(has, name || '.' || f)]
                   ELSE [name] END))) FROM required) AS missing
    FROM stores
)
SELECT store_id,
       CASE WHEN len(missing) > 0 THEN 'incompatible'
            WHEN NOT list_contains(has, 'metadata.database_schema_version') THEN 'legacy-compatible'
            WHEN regexp_full_match(schema_version, '\s*\+?0*1\s*') THEN 'compatible'
            ELSE 'incompatible' END AS status,
       missing
FROM gaps
