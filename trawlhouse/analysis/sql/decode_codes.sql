-- uses: indall, code_index
SELECT missiontype, startyear, platform, missionnumber, serialnumber, catchsampleid, specimenid, commonname,
    nation,
    (SELECT min(shortname) FROM code_index WHERE reftable = 'nation' AND code = nation) AS nation_label,
    stationtype,
    (SELECT min(shortname) FROM code_index WHERE reftable = 'stationtype' AND code = stationtype)
        AS stationtype_label,
    sampletype,
    (SELECT min(shortname) FROM code_index WHERE reftable = 'sampletype' AND code = sampletype)
        AS sampletype_label,
    sex,
    (SELECT min(shortname) FROM code_index WHERE reftable = 'sex' AND code = sex) AS sex_label,
    maturationstage,
    (SELECT min(shortname) FROM code_index WHERE reftable = 'maturationstage' AND code = maturationstage)
        AS maturationstage_label
FROM indall
