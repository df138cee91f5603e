-- uses: manifest_build
WITH old_rows AS (SELECT data_year, coalesce(COLUMNS(* EXCLUDE (data_year, checked_at)), '') FROM stored_manifest),
     new_rows AS (SELECT data_year, coalesce(COLUMNS(* EXCLUDE (data_year, checked_at)), '') FROM manifest_build)
SELECT data_year, count(*) FILTER (kind = 1) AS stored_rows, count(*) FILTER (kind = 2) AS current_rows,
       count(*) FILTER (kind = 3) AS only_stored, count(*) FILTER (kind = 4) AS only_current,
       max(kind) <= 2 AS is_equal
FROM (SELECT data_year, 1 AS kind FROM old_rows
      UNION ALL SELECT data_year, 2 FROM new_rows
      UNION ALL SELECT data_year, 3 FROM (FROM old_rows EXCEPT ALL FROM new_rows)
      UNION ALL SELECT data_year, 4 FROM (FROM new_rows EXCEPT ALL FROM old_rows))
GROUP BY data_year
