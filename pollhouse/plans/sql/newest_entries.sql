-- Per entity and id, the newest sound entry.
SELECT *
FROM {{checked_entries}}
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY entity, member_id ORDER BY landed_at DESC, file_id DESC) = 1
