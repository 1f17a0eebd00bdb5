WITH days AS (
    SELECT DISTINCT institute_id, parliament_id, survey_publish_date AS day
    FROM surveys
    WHERE institute_id IS NOT NULL AND parliament_id IS NOT NULL AND day IS NOT NULL
), pauses AS (
    SELECT *, day - lag(day) OVER (PARTITION BY institute_id, parliament_id ORDER BY day) AS pause
    FROM days
)
SELECT institute_id, parliament_id, count(*) AS publish_days, max(day) AS last_publish_date,
    median(pause) AS usual_pause, max(pause)::INTEGER AS longest_pause,
    ((SELECT max(day) FROM days) - max(day))::INTEGER AS days_silent
FROM pauses
GROUP BY institute_id, parliament_id
HAVING publish_days >= 5 AND days_silent > longest_pause
