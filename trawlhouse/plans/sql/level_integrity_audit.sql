WITH keyed (depth, startyear, key) AS (
    SELECT 1, startyear, [missiontype, platform, missionnumber::VARCHAR] FROM missions
    UNION ALL SELECT 2, startyear, [missiontype, platform] || [missionnumber, serialnumber]::VARCHAR[]
    FROM fishstations
    UNION ALL SELECT 3, startyear, [missiontype, platform] || [missionnumber, serialnumber, catchsampleid]::VARCHAR[]
    FROM catchsamples
    UNION ALL SELECT 4, startyear,
        [missiontype, platform] || [missionnumber, serialnumber, catchsampleid, specimenid]::VARCHAR[]
    FROM individuals
    UNION ALL SELECT 5, startyear, [missiontype, platform]
        || [missionnumber, serialnumber, catchsampleid, specimenid, agedeterminationid]::VARCHAR[]
    FROM agedeterminations
), counted AS (
    SELECT *, key[:-2] AS parent, count(*) AS copies FROM keyed GROUP BY ALL
), judged AS (
    SELECT *,
        depth > 1 AND NOT EXISTS (FROM counted AS up WHERE up.depth = k.depth - 1 AND up.startyear = k.startyear
                                                       AND up.key IS NOT DISTINCT FROM k.parent) AS orphan,
        depth < 5 AND NOT EXISTS (FROM counted AS low WHERE low.depth = k.depth + 1 AND low.startyear = k.startyear
                                                        AND low.parent IS NOT DISTINCT FROM k.key) AS childless
    FROM counted AS k
)
SELECT ['missions', 'fishstations', 'catchsamples', 'individuals', 'agedeterminations'][depth] AS level,
       startyear, sum(copies)::BIGINT AS row_count, count(*) AS distinct_keys,
       sum(if(list_count(key) < len(key), copies, 0))::BIGINT AS null_key_rows,
       count(*) FILTER (copies > 1) AS repeated_keys,
       sum(if(orphan, copies, 0))::BIGINT AS orphan_rows, sum(if(childless, copies, 0))::BIGINT AS childless_rows
FROM judged
GROUP BY ALL
