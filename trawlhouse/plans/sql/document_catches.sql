-- uses: document_elements
SELECT missiontype, startyear, platform, missionnumber, serialnumber, catchsampleid,
       try_cast(field['catchpartnumber'] AS INTEGER) AS catchpartnumber,
       field['commonname'] AS commonname, field['catchcategory'] AS catchcategory,
       field['sampletype'] AS sampletype, field['samplerecipient'] AS samplerecipient,
       try_cast(field['catchweight'] AS DOUBLE) AS catchweight,
       try_cast(field['catchcount'] AS INTEGER) AS catchcount, field['catchcomment'] AS catchcomment
FROM document_elements
WHERE element = 'catchsample'
