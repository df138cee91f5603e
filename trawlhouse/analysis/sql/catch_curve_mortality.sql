-- uses: numbers_at_age
WITH curves AS (
    SELECT startyear, commonname, min(age) AS first_age, count(*) AS ages,
           regr_slope(ln(number), age) AS slope, regr_r2(ln(number), age) AS fit
    FROM (SELECT * FROM numbers_at_age WHERE age >= 0
          QUALIFY age >= first(age) OVER (PARTITION BY startyear, commonname ORDER BY round(ln(number), 9) DESC, age))
    GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN ages IS NULL THEN 'no ages' WHEN ages < 4 THEN 'too few ages'
                   WHEN slope > -1e-9 THEN 'not falling' ELSE 'estimated' END AS status
    FROM (SELECT DISTINCT startyear, commonname FROM numbers_at_age) LEFT JOIN curves USING (startyear, commonname)
)
SELECT startyear, commonname, first_age, coalesce(ages, 0) AS ages, if(status = 'estimated', -slope, NULL) AS mortality,
       if(status = 'estimated', -slope * sqrt(round(1 - least(fit, 1), 12) / fit / (ages - 2)), NULL) AS std_error,
       if(status = 'estimated', fit, NULL) AS r_squared, status
FROM judged
