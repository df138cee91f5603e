-- uses: named_fish
WITH weighed AS (
    SELECT commonname, ln(length) AS x, ln(individualweight) AS y
    FROM named_fish WHERE plausible AND individualweight > 0
), lines AS (
    SELECT commonname, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS b
    FROM weighed GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT x) >= 3
)
SELECT commonname, count(*) AS fish, exp(intercept) AS a, b, sqrt(avg((y - intercept - b * x) ** 2)) AS log_rmse
FROM weighed JOIN lines USING (commonname)
GROUP BY ALL
