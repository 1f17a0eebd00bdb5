-- The parties among the entries named winners, as they come back from CSV.
SELECT member_id AS party_id, nullif(name, '') AS party_name, nullif(shortcut, '') AS party_shortcut
FROM winners
WHERE entity = 'parties'
