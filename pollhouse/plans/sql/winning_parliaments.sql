-- The parliaments among the entries named winners, as they come back from CSV.
SELECT member_id AS parliament_id, nullif(name, '') AS parliament_name,
    nullif(shortcut, '') AS parliament_shortcut, nullif(election, '') AS parliament_election
FROM winners
WHERE entity = 'parliaments'
