-- uses: haul_rates, area_surfaces
WITH strata AS (
    SELECT startyear, commonname, icesarea, coalesce(km2, 0) AS size, count(*) AS n, avg(rate) AS mean,
           var_samp(rate) AS variance, avg((rate > 0)::INT) AS occupied
    FROM haul_rates LEFT JOIN area_surfaces USING (icesarea)
    GROUP BY ALL
)
SELECT startyear, commonname, count(*) AS strata, sum(n)::BIGINT AS hauls, sum(size) AS surveyed_km2,
       sum(size * mean) / nullif(sum(size), 0) AS mean_rate,
       sqrt(sum(size * size * variance / n)) / nullif(sum(size), 0) AS std_error, sum(size * occupied) AS occupied_km2
FROM strata
GROUP BY ALL
HAVING max(occupied) > 0
