SELECT file_id, entity,
    first(file_id) OVER (PARTITION BY entity, body ORDER BY landed_at, file_id) AS kept_file_id,
    count(*) OVER (PARTITION BY entity, body) AS copy_count,
    strlen(body) AS body_bytes
FROM landing_files
