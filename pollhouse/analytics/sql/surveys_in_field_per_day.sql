SELECT parliament_id, field_date, count(DISTINCT survey_id) AS survey_count,
    count(DISTINCT institute_id) AS institute_count
FROM (
    SELECT *, unnest(generate_series(survey_start_date, survey_end_date, INTERVAL 1 DAY))::DATE
        AS field_date
    FROM surveys
    WHERE parliament_id IS NOT NULL AND survey_start_date <= survey_end_date
)
GROUP BY ALL
