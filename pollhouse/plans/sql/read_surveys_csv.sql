SELECT csv_id, status,
    f[1]::BIGINT AS survey_id, f[2]::BIGINT AS party_id, f[3]::BIGINT AS institute_id,
    f[4]::BIGINT AS parliament_id, f[5]::BIGINT AS method_id, f[6]::BIGINT AS tasker_id,
    f[7]::DOUBLE AS survey_result_by_percent, f[8]::DATE AS survey_publish_date,
    f[9]::DATE AS survey_start_date, f[10]::DATE AS survey_end_date,
    f[11]::BIGINT AS total_surveyees
FROM (
    SELECT *, CASE WHEN status = 'sound' THEN fields END AS f
    FROM {{csv_records}}
    WHERE table_name = 'surveys'
)
