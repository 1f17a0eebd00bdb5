SELECT DISTINCT institute_id, parliament_id, party_id, survey_id, survey_publish_date,
    survey_result_by_percent, total_surveyees, institute_name
FROM surveys LEFT JOIN institutes USING (institute_id)
WHERE institute_id IS NOT NULL AND parliament_id IS NOT NULL AND survey_publish_date IS NOT NULL
QUALIFY rank() OVER (
    PARTITION BY institute_id, parliament_id ORDER BY survey_publish_date DESC, survey_id DESC) = 1
