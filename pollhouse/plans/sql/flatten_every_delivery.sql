SELECT file_id, landed_at, timezone('UTC', landed_at)::DATE AS landed_date,
    unnest(result_rows, recursive := true)
FROM {{checked_entries}}
WHERE reason IS NULL
