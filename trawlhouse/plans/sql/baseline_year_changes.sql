-- uses: baseline_years, current_signals, local_delivery_inventory
WITH stored_keys AS (
    SELECT data_year, list_sort(list([missiontype, platform, delivery])) AS keys FROM stored_manifest GROUP BY ALL
), current_keys AS (
    SELECT data_year, list_sort(list([missiontype, platform, delivery])) AS keys FROM manifest_build GROUP BY ALL
), held_keys AS (
    SELECT data_year, list_sort(list([missiontype, platform, delivery])) AS keys
    FROM local_delivery_inventory GROUP BY ALL
), compared AS (
    SELECT b.data_year, t.moment AS baseline_at,
           list_sort(list_distinct(s.keys)) IS NOT DISTINCT FROM h.keys AS parsed_keys,
           coalesce(len(c.keys), 0) AS available,
           (SELECT count(*) FROM current_signals AS n WHERE n.data_year = b.data_year
               AND (t.moment IS NULL OR n.signal IS NULL OR n.signal > t.moment)) AS newer,
           [k FOR k IN s.keys IF k IS DISTINCT FROM ['', '', '']] IS DISTINCT FROM coalesce(c.keys, []) AS keys_differ
    FROM baseline_years AS b
    JOIN stored_keys AS s USING (data_year)
    LEFT JOIN current_keys AS c USING (data_year)
    LEFT JOIN held_keys AS h USING (data_year)
    LEFT JOIN source_times AS t ON t.text = b.first_check
)
SELECT *, newer > 0 OR (keys_differ AND NOT parsed_keys) AS changed FROM compared
