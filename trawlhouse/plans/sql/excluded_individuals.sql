SELECT i.*, if(c.names IS NULL, 'no_catch', 'no_species') AS reason
FROM individuals AS i
LEFT JOIN (SELECT (missiontype, startyear, platform, missionnumber, serialnumber, catchsampleid) AS catch_key,
                  count(commonname) AS names
           FROM catchsamples GROUP BY ALL) AS c
  ON c.catch_key IS NOT DISTINCT FROM (missiontype, startyear, platform, missionnumber, serialnumber, catchsampleid)
WHERE coalesce(c.names, 0) = 0
