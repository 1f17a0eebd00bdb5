SELECT parliament_id, party_id, publish_quarter, count(*) AS survey_count,
    try_cast(sum(total_surveyees) AS BIGINT) AS respondents,
    sum(pct * total_surveyees) / sum(total_surveyees) AS weighted_percent, avg(pct) AS mean_percent
FROM {{dated_results}}
WHERE total_surveyees > 0
GROUP BY ALL
