WITH names AS MATERIALIZED (
    SELECT entity, member_id, landed_at AS since, file_id AS delivery, name
    FROM {{checked_entries}}
    WHERE entity <> 'surveys' AND reason IS NULL
)
SELECT survey_id, party_id, parliament_id, institute_id, survey_result_by_percent, landed_at,
    (SELECT arg_max_null(name, (since, delivery)) FROM names
        WHERE entity = 'parties' AND member_id = party_id AND since <= landed_at) AS party_name,
    (SELECT arg_max_null(name, (since, delivery)) FROM names
        WHERE entity = 'parliaments' AND member_id = parliament_id AND since <= landed_at
    ) AS parliament_name,
    (SELECT arg_max_null(name, (since, delivery)) FROM names
        WHERE entity = 'institutes' AND member_id = institute_id AND since <= landed_at
    ) AS institute_name
FROM (SELECT unnest(result_rows, recursive := true), landed_at FROM {{newest_entries}})
