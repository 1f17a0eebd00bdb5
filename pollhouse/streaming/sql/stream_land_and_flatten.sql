WITH landing_files AS {{landed_snapshots}}
SELECT file_id AS snapshot_id, landed_at AS fetched_at, unnest(result_rows, recursive := true)
FROM {{checked_entries}}
WHERE reason IS NULL
