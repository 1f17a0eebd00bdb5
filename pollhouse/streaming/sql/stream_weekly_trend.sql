SELECT parliament_id, party_id, period_start, count(*) AS survey_count,
    try_cast(sum(total_surveyees) AS BIGINT) AS respondents,
    sum(pct * total_surveyees) / sum(total_surveyees) AS weighted_percent
FROM (SELECT *, unnest([week_start, week_start - 7]) AS period_start FROM {{dated_results}})
WHERE total_surveyees > 0
GROUP BY ALL
