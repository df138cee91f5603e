-- uses: numbers_at_age, named_fish
WITH traits AS (
    SELECT startyear, commonname, age, grouping(startyear) AS pooled,
           count(*) FILTER (individualweight > 0) AS weighed,
           median(individualweight) FILTER (individualweight > 0) AS weight,
           count(*) FILTER (maturationstage IN ('1', '2', '3', '4')) AS staged,
           count(*) FILTER (maturationstage IN ('2', '3', '4')) / nullif(staged, 0) AS share
    FROM named_fish WHERE plausible
    GROUP BY commonname, age, ROLLUP (startyear)
)
SELECT n.startyear, n.commonname, n.age, number, own.weighed, coalesce(own.weight, every.weight) AS weight_kg,
       own.staged, coalesce(own.share, every.share) AS mature_share,
       number * weight_kg AS biomass_kg, biomass_kg * mature_share AS spawning_kg
FROM numbers_at_age AS n
JOIN traits AS own ON own.startyear = n.startyear AND own.commonname = n.commonname AND own.age = n.age
JOIN traits AS every ON every.pooled = 1 AND every.commonname = n.commonname AND every.age = n.age
