-- uses: sampled_individuals
SELECT i.* REPLACE (a.missiontype AS missiontype, a.startyear AS startyear, a.platform AS platform,
                    a.missionnumber AS missionnumber, a.serialnumber AS serialnumber,
                    a.catchsampleid AS catchsampleid, a.specimenid AS specimenid),
       agedeterminationid, age, readability, readingdate,
       count(*) OVER (PARTITION BY a.startyear, a.platform, a.serialnumber, i.catchpartnumber, a.specimenid)
           AS numberofreads
FROM agedeterminations AS a LEFT JOIN sampled_individuals AS i
  ON (i.missiontype, i.startyear, i.platform, i.missionnumber, i.serialnumber, i.catchsampleid, i.specimenid)
     IS NOT DISTINCT FROM
     (a.missiontype, a.startyear, a.platform, a.missionnumber, a.serialnumber, a.catchsampleid, a.specimenid)
