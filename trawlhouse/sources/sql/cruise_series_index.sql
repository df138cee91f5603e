-- uses: register_rows
SELECT series.field['code']::BIGINT AS cruiseseriescode, series.field['name'] AS name,
       years.field['sampleTime']::INTEGER AS startyear,
       cruises.field['cruisenr'] AS cruise, cruises.field['shipName'] AS platformname
FROM register_rows AS series
JOIN register_rows AS years ON years.path = series.path || '/' || series.field['code'] || '/samples'
JOIN register_rows AS cruises ON cruises.path = years.path || '/' || years.field['sampleTime'] || '/cruises'
WHERE series.path = 'model/cruiseseries'
