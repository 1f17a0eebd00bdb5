-- Each table is joined to one row of weight 0, so that an empty table still shows its columns.
WITH all_rows AS (
    SELECT 'surveys' AS table_name, to_json(t) AS cells, survey_id IS NOT NULL AS real
    FROM (SELECT s.* FROM (SELECT 1) LEFT JOIN surveys s ON true) t
    UNION ALL SELECT 'parliaments', to_json(t), parliament_id IS NOT NULL
    FROM (SELECT d.* FROM (SELECT 1) LEFT JOIN parliaments d ON true) t
    UNION ALL SELECT 'institutes', to_json(t), institute_id IS NOT NULL
    FROM (SELECT d.* FROM (SELECT 1) LEFT JOIN institutes d ON true) t
    UNION ALL SELECT 'taskers', to_json(t), tasker_id IS NOT NULL
    FROM (SELECT d.* FROM (SELECT 1) LEFT JOIN taskers d ON true) t
    UNION ALL SELECT 'methods', to_json(t), method_id IS NOT NULL
    FROM (SELECT d.* FROM (SELECT 1) LEFT JOIN methods d ON true) t
    UNION ALL SELECT 'parties', to_json(t), party_id IS NOT NULL
    FROM (SELECT d.* FROM (SELECT 1) LEFT JOIN parties d ON true) t
), counts AS (
    SELECT table_name, c.key AS column_name,
        CASE c.value::VARCHAR WHEN 'null' THEN NULL WHEN '-0.0' THEN '0.0' ELSE c.value::VARCHAR END
            AS cell,
        count_if(real) AS n
    FROM all_rows, json_each(cells) c
    GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0)::BIGINT AS top_count
FROM counts
GROUP BY ALL
