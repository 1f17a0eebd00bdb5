WITH entries AS MATERIALIZED {{checked_entries}},
winners AS MATERIALIZED {{newest_entries}},
unreadable AS (SELECT * FROM landing_files ANTI JOIN {{readable_files}} USING (file_id)),
stored AS (
    SELECT entity, member_id, CASE WHEN entity = 'surveys' THEN len(result_rows) ELSE 1 END AS size
    FROM winners
    WHERE size > 0
)
SELECT table_name,
    (SELECT count(*) FROM landing_files WHERE entity = table_name) AS file_count,
    (SELECT count(*) FROM unreadable WHERE entity = table_name) AS unreadable_files,
    (SELECT count(*) FROM entries WHERE entity = table_name) AS entries,
    (SELECT count(reason) FROM entries WHERE entity = table_name) AS faulty_entries,
    (SELECT count(*) FROM entries WHERE entity = table_name AND reason IS NULL)
        - (SELECT count(*) FROM winners WHERE entity = table_name) AS superseded_entries,
    (SELECT coalesce(sum(size), 0)::BIGINT FROM stored WHERE entity = table_name) AS row_count,
    (SELECT count(*) FROM stored WHERE entity = table_name) AS id_count,
    (SELECT max(member_id) FROM stored WHERE entity = table_name) AS max_id
FROM unnest(['surveys', 'parliaments', 'institutes', 'taskers', 'methods', 'parties']) t(table_name)
