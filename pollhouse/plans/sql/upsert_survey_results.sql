WITH landed AS MATERIALIZED (SELECT * FROM {{newest_entries}} WHERE entity = 'surveys')
SELECT unnest(result_rows, recursive := true), file_id FROM landed
UNION ALL
SELECT DISTINCT *, NULL FROM surveys WHERE survey_id NOT IN (SELECT member_id FROM landed)
