SELECT table_name,
    row_number() OVER (PARTITION BY table_name ORDER BY first_id, party_id)::INTEGER AS row_no,
    * EXCLUDE (table_name), count(*) OVER (PARTITION BY table_name) AS table_rows
FROM (
    SELECT 'surveys' AS table_name, survey_id AS first_id, party_id, survey_result_by_percent,
        NULL AS name
    FROM surveys
    UNION ALL
    SELECT entity, member_id, NULL, NULL, name FROM {{dimension_members}}
)
QUALIFY row_no <= 20
