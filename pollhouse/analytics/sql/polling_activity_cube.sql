SELECT grouping(parliament_id, institute_id, method_id, publish_year)::INTEGER AS rolled_up,
    parliament_id, institute_id, method_id, publish_year,
    count(DISTINCT survey_id) AS survey_count, count(*) AS result_count,
    max(survey_publish_date) AS last_publish_date
FROM (SELECT DISTINCT *, year(survey_publish_date)::INTEGER AS publish_year FROM surveys)
GROUP BY CUBE (parliament_id, institute_id, method_id, publish_year)
HAVING count(*) > 0
