-- uses: haul_rates
SELECT startyear, icesarea, commonname, count(*) AS hauls, count(*) FILTER (rate > 0) AS positive_hauls,
       avg(rate) AS mean_rate, stddev_samp(rate) AS sd_rate
FROM haul_rates
GROUP BY ALL
HAVING positive_hauls > 0
