WITH results AS (
    SELECT survey_id, parliament_id, publish_year, party_id, pct,
        sum(pct) OVER (PARTITION BY survey_id, parliament_id, publish_year) AS total
    FROM {{dated_results}}
    WHERE party_id <> 0 AND pct >= 5
), candidates AS (
    SELECT parliament_id, publish_year, total, [party_id] AS ids, [pct] AS percents FROM results
    UNION ALL
    SELECT parliament_id, publish_year, a.total, [a.party_id, b.party_id], [a.pct, b.pct]
    FROM results a JOIN results b USING (survey_id, parliament_id, publish_year)
    WHERE a.party_id < b.party_id
    UNION ALL
    SELECT parliament_id, publish_year, a.total, [a.party_id, b.party_id, c.party_id],
        [a.pct, b.pct, c.pct]
    FROM results a
    JOIN results b USING (survey_id, parliament_id, publish_year)
    JOIN results c USING (survey_id, parliament_id, publish_year)
    WHERE a.party_id < b.party_id AND b.party_id < c.party_id
)
SELECT parliament_id, publish_year, array_to_string(ids, '+') AS coalition,
    len(ids)::INTEGER AS party_count, count(*) AS winning_surveys,
    count(*) / any_value(polls) AS survey_share
FROM candidates
JOIN (
    SELECT parliament_id, publish_year, count(DISTINCT survey_id) AS polls FROM results GROUP BY ALL
) USING (parliament_id, publish_year)
WHERE round(2 * list_sum(percents) - total, 6) > 0
  AND NOT list_bool_or([round(2 * (list_sum(percents) - p) - total, 6) > 0 FOR p IN percents])
GROUP BY ALL
