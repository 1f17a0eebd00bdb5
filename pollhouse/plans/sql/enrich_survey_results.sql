SELECT party_id, parliament_id, * EXCLUDE (party_id, parliament_id)
FROM surveys FULL JOIN parliaments USING (parliament_id) FULL JOIN parties USING (party_id)
