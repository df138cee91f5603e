-- uses: sampled_individuals
SELECT i.* REPLACE (coalesce(preferredagereading, 1) AS preferredagereading), age, readability, readingdate
FROM sampled_individuals AS i LEFT JOIN agedeterminations AS a
  ON (i.missiontype, i.startyear, i.platform, i.missionnumber, i.serialnumber, i.catchsampleid, i.specimenid)
     IS NOT DISTINCT FROM
     (a.missiontype, a.startyear, a.platform, a.missionnumber, a.serialnumber, a.catchsampleid, a.specimenid)
 AND a.agedeterminationid = coalesce(i.preferredagereading, 1)
