WITH fetches AS (
    SELECT fetch_id, count(*) AS file_count, min(landed_at) AS first_landed_at,
        unnest(['database', 'institutes', 'methods', 'parliaments', 'parties', 'surveys', 'taskers'])
            AS entity
    FROM landing_files
    GROUP BY fetch_id
), arrivals AS (
    SELECT fetch_id, entity, min(landed_at) AS arrived FROM {{readable_files}} GROUP BY ALL
)
SELECT fetch_id, file_count, first_landed_at,
    coalesce(string_agg(entity, ',' ORDER BY entity) FILTER (arrived IS NULL), '')
        AS missing_entities,
    CASE WHEN count(arrived) = 7 THEN max(arrived) END AS completed_at,
    CASE
        WHEN completed_at IS NULL THEN 'incomplete'
        WHEN completed_at <= first_landed_at + INTERVAL 3600 SECOND THEN 'on_time'
        ELSE 'late'
    END AS status
FROM fetches LEFT JOIN arrivals USING (fetch_id, entity)
GROUP BY fetch_id, file_count, first_landed_at
