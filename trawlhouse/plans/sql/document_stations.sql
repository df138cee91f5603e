-- uses: document_elements
SELECT missiontype, startyear, platform, missionnumber, serialnumber,
       field['nation'] AS nation, field['stationtype'] AS stationtype,
       field['haulvalidity'] AS haulvalidity, field['gear'] AS gear,
       field['stationstartdate'] AS stationstartdate, field['stationstarttime'] AS stationstarttime,
       field['stationstopdate'] AS stationstopdate, field['stationstoptime'] AS stationstoptime,
       try_cast(field['longitudestart'] AS DOUBLE) AS longitudestart,
       try_cast(field['latitudestart'] AS DOUBLE) AS latitudestart,
       try_cast(field['bottomdepthstart'] AS DOUBLE) AS bottomdepthstart,
       try_cast(field['distance'] AS DOUBLE) AS distance,
       field['area'] AS area, field['stationcomment'] AS stationcomment
FROM document_elements
WHERE element = 'fishstation'
