WITH deliveries AS MATERIALIZED (
    SELECT member_id AS survey_id, file_id, landed_at, result_rows,
        lag(result_rows) OVER (PARTITION BY member_id ORDER BY landed_at, file_id) AS rows_before
    FROM {{checked_entries}}
    WHERE entity = 'surveys' AND reason IS NULL
), later AS (
    SELECT *, new.party_id
    FROM (SELECT survey_id, file_id, landed_at, unnest(result_rows) AS new FROM deliveries)
), earlier AS (
    SELECT *, old.party_id
    FROM (SELECT survey_id, file_id, landed_at, unnest(rows_before) AS old FROM deliveries)
)
SELECT survey_id, file_id, party_id, landed_at,
    CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    old.survey_result_by_percent AS old_percent, new.survey_result_by_percent AS new_percent
FROM later FULL JOIN earlier USING (survey_id, file_id, party_id, landed_at)
WHERE old IS DISTINCT FROM new
