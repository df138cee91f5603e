-- uses: raised_length_frequency, age_length_key
WITH parts AS (
    SELECT startyear, commonname, age, r.length_cm, raised * coalesce(share, 1) AS part
    FROM raised_length_frequency AS r LEFT JOIN age_length_key AS k USING (startyear, commonname)
    QUALIFY rank() OVER (PARTITION BY startyear, commonname, r.length_cm
                         ORDER BY abs(k.length_cm - r.length_cm), k.length_cm) = 1
)
SELECT startyear, commonname, age, startyear - age AS year_class, sum(part) AS number,
       sum(part * length_cm) / sum(part) AS mean_length_cm
FROM parts
GROUP BY ALL
