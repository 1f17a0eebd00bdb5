WITH decisive AS (
    SELECT fetch_id, file_id
    FROM landing_files
    WHERE entity IN ('surveys', 'parliaments', 'institutes', 'taskers', 'methods', 'parties')
    QUALIFY row_number() OVER (
        PARTITION BY fetch_id, entity ORDER BY landed_at DESC, file_id DESC) = 1
), per_file AS (
    SELECT file_id, count(reason) AS faults, sum(len(result_rows)) AS size
    FROM {{checked_entries}}
    GROUP BY ALL
)
SELECT fetch_id,
    6 - count(file_id) AS missing_entities,
    count(file_id) - count(readable) AS unreadable_files,
    coalesce(sum(faults), 0)::BIGINT AS faulty_entries,
    missing_entities = 0 AND unreadable_files = 0 AND faulty_entries = 0 AS accepted,
    CASE WHEN accepted THEN coalesce(sum(size), 0) ELSE 0 END::BIGINT AS loaded_rows
FROM (SELECT DISTINCT fetch_id FROM landing_files)
LEFT JOIN decisive USING (fetch_id)
LEFT JOIN (SELECT file_id, true AS readable FROM {{readable_files}}) USING (file_id)
LEFT JOIN per_file USING (file_id)
GROUP BY fetch_id
