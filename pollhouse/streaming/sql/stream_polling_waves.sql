WITH paused AS (
    SELECT *, survey_publish_date - lag(survey_publish_date)
        OVER (PARTITION BY institute_id, parliament_id ORDER BY survey_publish_date) AS pause
    FROM surveys
    WHERE institute_id IS NOT NULL AND parliament_id IS NOT NULL AND survey_publish_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 14)
        OVER (PARTITION BY institute_id, parliament_id ORDER BY survey_publish_date) AS wave
    FROM paused
)
SELECT institute_id, parliament_id, min(survey_publish_date) AS first_date,
    max(survey_publish_date) AS last_date, count(DISTINCT survey_id) AS survey_count
FROM numbered
GROUP BY institute_id, parliament_id, wave
