-- uses: answer_outcomes
-- Every time text of the manifest and the answers, with the moment that it stands for.
SELECT text, try_strptime(
           regexp_replace(regexp_replace(text, ' UTC$', ''), '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun),', 'day'),
           ['day %d %b %Y %H:%M:%S GMT', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%d %H:%M:%S']
       ) AS moment
FROM (SELECT unnest([last_modified, last_snapshot_time, checked_at]) AS text FROM stored_manifest
      UNION SELECT unnest([last_modified, last_snapshot_time]) FROM answer_outcomes)
