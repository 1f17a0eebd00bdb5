WITH results AS {{dated_results}}
SELECT d.parliament_id, d.party_id, d.day AS survey_publish_date, count(*) AS survey_count,
    count(DISTINCT institute_id) AS institute_count, avg(pct) AS mean_percent,
    min(pct) AS min_percent, max(pct) AS max_percent
FROM (SELECT DISTINCT parliament_id, party_id, day FROM results) d
JOIN results r ON r.parliament_id = d.parliament_id AND r.party_id = d.party_id
    AND r.day BETWEEN d.day - 29 AND d.day
GROUP BY ALL
