SELECT unnest(result_rows, recursive := true) FROM {{newest_entries}}
