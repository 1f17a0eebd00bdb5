SELECT entity, member_id, landed_at, file_id, reason,
    count(reason) OVER member AS faulty_deliveries,
    max(landed_at) FILTER (reason IS NULL) OVER member AS last_sound_at
FROM {{checked_entries}}
WHERE reason IS DISTINCT FROM 'bad_id'
WINDOW member AS (PARTITION BY entity, member_id)
QUALIFY row_number() OVER (member ORDER BY landed_at DESC, file_id DESC) = 1 AND reason IS NOT NULL
