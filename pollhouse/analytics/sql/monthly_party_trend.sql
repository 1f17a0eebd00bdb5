SELECT parliament_id, party_id, publish_month, parliament_shortcut, party_shortcut,
    count(*) AS survey_count, avg(pct) AS mean_percent,
    min(pct) AS min_percent, max(pct) AS max_percent
FROM {{dated_results}} LEFT JOIN parliaments USING (parliament_id) LEFT JOIN parties USING (party_id)
GROUP BY ALL
