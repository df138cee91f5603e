-- uses: baseline_year_changes, manifest_delivery_diff
WITH years AS (
    SELECT data_year,
           (SELECT count(*) FROM delivery_inventory WHERE data_year = y.data_year) AS listed,
           (SELECT count(*) FROM manifest_build WHERE data_year = y.data_year) AS available,
           (SELECT count(*) FROM stored_manifest WHERE data_year = y.data_year) AS stored_rows
    FROM (SELECT data_year FROM stored_manifest UNION SELECT data_year FROM manifest_build
          UNION SELECT startyear FROM missions) AS y
), changed_years AS (
    SELECT data_year FROM baseline_year_changes WHERE changed
    UNION SELECT data_year FROM manifest_delivery_diff WHERE change <> 'same'
)
SELECT *, CASE WHEN data_year NOT IN (FROM changed_years) THEN 'keep'
               WHEN listed > 0 THEN 'replace' ELSE 'remove' END AS action
FROM years
