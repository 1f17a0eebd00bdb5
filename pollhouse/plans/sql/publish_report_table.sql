SELECT survey_result_by_percent, survey_publish_date, survey_start_date, survey_end_date,
    try_cast(total_surveyees AS INTEGER) AS total_surveyees,
    party_name, party_shortcut, parliament_shortcut
FROM {{enrich_survey_results}}
