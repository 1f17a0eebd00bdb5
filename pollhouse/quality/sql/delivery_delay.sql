WITH firsts AS (
    SELECT member_id AS survey_id, result_rows[1].institute_id AS institute_id,
        timezone('UTC', landed_at)::DATE - result_rows[1].survey_publish_date AS delay
    FROM {{checked_entries}}
    WHERE reason IS NULL AND len(result_rows) > 0
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY landed_at, file_id) = 1
)
SELECT institute_id, count(*) AS survey_count, avg(delay) AS mean_delay,
    median(delay) AS median_delay, max(delay)::INTEGER AS max_delay,
    count(*) FILTER (delay > 7) AS late_count
FROM firsts ANTI JOIN surveys USING (survey_id)
WHERE delay IS NOT NULL
GROUP BY institute_id
