SELECT s.*, parliament_name, parliament_shortcut, parliament_election, party_name, party_shortcut,
    institute_name, method_name, tasker_name, year(survey_publish_date)::INTEGER AS publish_year
FROM (SELECT DISTINCT * FROM surveys) s
LEFT JOIN parliaments USING (parliament_id)
LEFT JOIN parties USING (party_id)
LEFT JOIN institutes USING (institute_id)
LEFT JOIN methods USING (method_id)
LEFT JOIN taskers USING (tasker_id)
