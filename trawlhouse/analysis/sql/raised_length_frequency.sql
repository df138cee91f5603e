-- uses: named_fish
SELECT startyear, commonname, length_cm, count(*) AS measured, sum(stands_for) AS raised
FROM (SELECT *, greatest(catchcount / count(*) OVER (PARTITION BY catch_key, commonname), 1) AS stands_for
      FROM named_fish WHERE plausible)
GROUP BY ALL
