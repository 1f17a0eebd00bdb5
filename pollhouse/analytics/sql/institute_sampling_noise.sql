WITH successions AS (
    SELECT institute_id, day - lag(day) OVER series AS apart,
        pct - lag(pct) OVER series AS change, (pct + lag(pct) OVER series) / 2 AS level,
        level * (100 - level)
            * (1 / total_surveyees + 1 / lag(total_surveyees) OVER series) AS variance
    FROM {{dated_results}}
    WHERE institute_id IS NOT NULL AND total_surveyees > 0
    WINDOW series AS (PARTITION BY parliament_id, institute_id, party_id ORDER BY day, survey_id)
)
SELECT institute_id, count(*) AS comparisons, sqrt(avg(change * change / variance)) AS noise_ratio,
    avg((abs(change / sqrt(variance)) > 1.96)::INTEGER) AS surprising_share
FROM successions
WHERE apart <= 14 AND variance > 0
GROUP BY institute_id
