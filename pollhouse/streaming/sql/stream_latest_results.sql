SELECT parliament_id, institute_id, party_id, survey_id, survey_publish_date,
    survey_result_by_percent, lead(pct) OVER newest_first AS previous_percent,
    coalesce(round(abs(pct - previous_percent), 6) >= 3, false) AS large_swing
FROM {{dated_results}}
WHERE institute_id IS NOT NULL
WINDOW newest_first AS (
    PARTITION BY parliament_id, institute_id, party_id ORDER BY day DESC, survey_id DESC)
QUALIFY row_number() OVER newest_first = 1
