WITH results AS {{valid_results}}
SELECT parliament_id, a.party_id AS party_a, b.party_id AS party_b, count(*) AS survey_count,
    CASE WHEN min(a.pct) < max(a.pct) AND min(b.pct) < max(b.pct)
        THEN round(corr(a.pct, b.pct), 9) END AS correlation
FROM results a JOIN results b USING (survey_id, parliament_id)
WHERE a.party_id < b.party_id
GROUP BY ALL
HAVING count(*) >= 3
