WITH contents AS (
    SELECT survey_id,
        list((institute_id, parliament_id, survey_start_date, survey_end_date, total_surveyees,
            party_id, survey_result_by_percent) ORDER BY party_id) AS content
    FROM (SELECT DISTINCT * FROM surveys)
    WHERE COLUMNS('institute_id|parliament_id|start_date|end_date|percent') IS NOT NULL
    GROUP BY survey_id
)
SELECT survey_id, min(survey_id) OVER equals AS original_id, count(*) OVER equals AS group_size,
    len(content) AS party_count
FROM contents
WINDOW equals AS (PARTITION BY content)
QUALIFY group_size > 1
