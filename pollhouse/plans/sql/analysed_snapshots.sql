-- The documents of the snapshots that have the three analysed entities, in the columns of landed files.
WITH landing_files AS (SELECT snapshot_id AS file_id, fetched_at AS landed_at, body FROM api_snapshots)
SELECT file_id, lower(e.key) AS entity, landed_at, arg_max(e.value, e.id)::VARCHAR AS body
FROM {{readable_files}} f, json_each(f.body) e
WHERE e.key IN ('Parliaments', 'Parties', 'Surveys')
GROUP BY file_id, e.key, landed_at
QUALIFY count(*) OVER (PARTITION BY file_id) = 3
