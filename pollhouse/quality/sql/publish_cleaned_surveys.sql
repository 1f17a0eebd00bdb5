WITH checked AS (
    SELECT *, CASE
        WHEN parliament_id IS NULL OR survey_publish_date IS NULL OR survey_result_by_percent IS NULL
            THEN 'incomplete'
        WHEN survey_result_by_percent NOT BETWEEN 0 AND 100 OR total_surveyees NOT BETWEEN 1 AND 2147483647
            OR survey_start_date > survey_end_date OR survey_end_date > survey_publish_date THEN 'implausible'
        WHEN round(sum(survey_result_by_percent) OVER (PARTITION BY survey_id), 6) NOT BETWEEN 97 AND 103
            THEN 'total_off' END AS fault
    FROM (SELECT DISTINCT * FROM surveys)
), contents AS (
    SELECT survey_id, list((institute_id, parliament_id, survey_start_date, survey_end_date,
        total_surveyees, party_id, survey_result_by_percent) ORDER BY party_id) AS content
    FROM checked WHERE fault IS NULL GROUP BY survey_id
), copies AS (
    SELECT survey_id, min(survey_id) OVER (PARTITION BY content) AS first_id
    FROM contents QUALIFY first_id < survey_id
)
SELECT checked.* EXCLUDE (fault), coalesce(fault, if(first_id IS NULL, 'kept', 'republished')) AS verdict,
    if(fault IS NULL, first_id, NULL) AS original_id
FROM checked LEFT JOIN copies USING (survey_id)
