SELECT entity, field.key AS field_name,
    CASE json_type(field.value)
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
        ELSE lower(json_type(field.value))
    END AS json_type,
    count(*) AS entry_count, count(DISTINCT file_id) AS file_count,
    min(landed_at) AS first_seen, max(landed_at) AS last_seen
FROM (SELECT *, unnest(map_entries(fields)) AS field FROM {{landed_entries}})
GROUP BY ALL
