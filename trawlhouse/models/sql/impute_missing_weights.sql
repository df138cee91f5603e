-- uses: length_weight_fit
SELECT missiontype, startyear, platform, missionnumber, serialnumber, catchsampleid, specimenid, commonname,
       length, if(individualweight > 0, individualweight, a * length ** b) AS weight_kg,
       CASE WHEN individualweight > 0 THEN 'measured' WHEN a IS NOT NULL THEN 'predicted'
            ELSE 'unknown' END AS weight_source
FROM named_fish LEFT JOIN length_weight_fit USING (commonname)
WHERE plausible
