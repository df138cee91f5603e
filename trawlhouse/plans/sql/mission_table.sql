-- uses: cruise_series_index
WITH matched AS (
    SELECT *, startyear || '_' || row_number() OVER (PARTITION BY startyear ORDER BY mission_seq) AS missionid,
           (SELECT coalesce(string_agg(s.cruiseseriescode, ',' ORDER BY s.cruiseseriescode::VARCHAR), 'NA')
            FROM cruise_series_index AS s
            WHERE s.startyear = m.startyear AND s.platformname IS NOT DISTINCT FROM m.platformname
              AND s.cruise IS NOT DISTINCT FROM m.cruise) AS codes
    FROM missions AS m
)
SELECT * EXCLUDE (mission_seq, codes), string_agg(codes, ',') OVER whole_key AS cruiseseriescode
FROM matched
WINDOW whole_key AS (PARTITION BY missiontype, startyear, platform, missionnumber ORDER BY mission_seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY mission_seq = min(mission_seq) OVER whole_key
