-- Every entry of the readable files of the six tables, with its fields if it is an object.
WITH entries AS (
    SELECT file_id, entity, landed_at, e.key AS entry_key, arg_max(e.value, e.id) AS value
    FROM {{readable_files}} f, json_each(f.body) e
    WHERE entity IN ('surveys', 'parliaments', 'institutes', 'taskers', 'methods', 'parties')
    GROUP BY ALL
), fields AS (
    SELECT file_id, entity, entry_key, f.key AS name, arg_max(f.value, f.id) AS value
    FROM entries e, json_each(e.value) f
    WHERE json_type(e.value) = 'OBJECT'
    GROUP BY ALL
)
SELECT *
FROM entries
LEFT JOIN (
    SELECT file_id, entity, entry_key, map(list(name), list(value)) AS fields
    FROM fields
    GROUP BY ALL
) USING (file_id, entity, entry_key)
