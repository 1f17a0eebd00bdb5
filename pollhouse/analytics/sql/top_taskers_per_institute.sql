SELECT institute_id,
    row_number() OVER (PARTITION BY institute_id ORDER BY survey_count DESC, tasker_id)::INTEGER
        AS place,
    tasker_id, survey_count,
    survey_count / sum(survey_count) OVER (PARTITION BY institute_id) AS survey_share,
    institute_name, tasker_name
FROM (
    SELECT institute_id, tasker_id, count(DISTINCT survey_id) AS survey_count
    FROM surveys
    WHERE institute_id IS NOT NULL AND tasker_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN institutes USING (institute_id)
LEFT JOIN taskers USING (tasker_id)
QUALIFY place <= 3
