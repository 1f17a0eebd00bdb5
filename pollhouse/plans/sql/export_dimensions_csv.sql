SELECT entity, member_id, nullif(name, '') AS name, nullif(shortcut, '') AS shortcut,
    nullif(election, '') AS election
FROM {{dimension_members}}
