SELECT institute_id, tasker_id, count(*) AS approx_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM surveys
WHERE institute_id IS NOT NULL AND tasker_id IS NOT NULL
GROUP BY institute_id, tasker_id
QUALIFY 200 * approx_rows >= total_rows
