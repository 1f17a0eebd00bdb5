-- The distinct rows with a percent from 0 to 100, with short names and the periods of publication.
SELECT DISTINCT *, survey_result_by_percent AS pct, survey_publish_date AS day,
    date_trunc('week', day)::DATE AS week_start, date_trunc('month', day)::DATE AS publish_month,
    date_trunc('quarter', day)::DATE AS publish_quarter, year(day)::INTEGER AS publish_year
FROM surveys
WHERE pct BETWEEN 0 AND 100
