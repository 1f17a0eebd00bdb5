SELECT entity, member_id, name, shortcut, election, file_id
FROM {{newest_entries}}
WHERE entity <> 'surveys'
