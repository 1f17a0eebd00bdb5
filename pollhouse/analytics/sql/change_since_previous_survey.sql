SELECT survey_id, party_id, parliament_id, institute_id, survey_publish_date,
    survey_result_by_percent, lag(survey_id) OVER series AS previous_survey_id,
    (day - lag(day) OVER series)::INTEGER AS days_since,
    round(pct - lag(pct) OVER series, 9) AS change_points
FROM {{dated_results}}
WHERE institute_id IS NOT NULL
WINDOW series AS (PARTITION BY parliament_id, institute_id, party_id ORDER BY day, survey_id)
