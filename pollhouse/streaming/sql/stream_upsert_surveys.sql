SELECT unnest(result_rows, recursive := true), file_id, landed_at FROM {{newest_entries}}
