-- uses: cruise_series_index, gear_index, taxa_index, code_index
SELECT *, min(built_rows) OVER () > 0 AS published, if(published, built_rows, 0) AS stored_rows
FROM (SELECT 'csindex' AS table_name, count(*) AS built_rows FROM cruise_series_index
      UNION ALL SELECT 'gearindex', count(*) FROM gear_index
      UNION ALL SELECT 'taxaindex', count(*) FROM taxa_index
      UNION ALL SELECT 'codeindex', count(*) FROM code_index)
