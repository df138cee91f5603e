-- uses: named_fish
SELECT *, fish / sum(fish) OVER (PARTITION BY startyear, commonname, length_cm) AS share
FROM (SELECT startyear, commonname, length_cm, age, count(*) AS fish
      FROM named_fish WHERE plausible AND age IS NOT NULL GROUP BY ALL)
