WITH counted AS (SELECT *, count(*) AS copies FROM surveys GROUP BY ALL),
checked AS (
    SELECT survey_id,
        list_count([institute_id, parliament_id, method_id, tasker_id, total_surveyees]) < 5
            OR list_count([survey_publish_date, survey_start_date, survey_end_date]) < 3
            OR survey_result_by_percent IS NULL AS missing_value,
        survey_result_by_percent NOT BETWEEN 0 AND 100 AS percent_range,
        total_surveyees NOT BETWEEN 1 AND 2147483647 AS size_range,
        survey_start_date > survey_end_date AS period_reversed,
        survey_publish_date < survey_end_date AS published_early,
        copies > 1 AS repeated_row,
        survey_result_by_percent IS NOT NULL
            AND round(sum(survey_result_by_percent) OVER (PARTITION BY survey_id), 6)
            NOT BETWEEN 97 AND 103 AS total_off
    FROM counted
)
SELECT survey_id, rule, count(*) AS row_count
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (survey_id)) INTO NAME rule VALUE broken)
WHERE broken
GROUP BY ALL
