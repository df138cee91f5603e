-- uses: register_rows
SELECT split_part(path, '/', 2) AS reftable, field['code'] AS code,
       if(count(field['shortname']) OVER () > 0, field['shortname'], field['name']) AS shortname,
       field['description'] AS description
FROM register_rows
WHERE lang = 'en' AND path LIKE 'dataset/%' AND reftable IN (
    'sex', 'maturationstage', 'nation', 'samplequality', 'haulvalidity', 'sampletype', 'agingstructure',
    'lengthmeasurement', 'lengthresolution', 'fat', 'digestion', 'liver', 'identification',
    'abundancecategory', 'stationtype', 'samplerecipient')
