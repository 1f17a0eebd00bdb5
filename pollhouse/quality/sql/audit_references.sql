WITH uses AS (
    SELECT survey_id,
        unnest(['parliaments', 'institutes', 'taskers', 'methods', 'parties']) AS entity,
        unnest([parliament_id, institute_id, tasker_id, method_id, party_id]) AS member_id
    FROM surveys
), members AS {{dimension_members}}
SELECT entity, member_id, CASE WHEN member_id IS NULL THEN 'blank' ELSE 'orphan' END AS finding,
    count(*) AS row_count, count(DISTINCT survey_id) AS survey_count
FROM uses ANTI JOIN members USING (entity, member_id)
GROUP BY entity, member_id
UNION ALL
SELECT entity, member_id, 'unused', 0, 0 FROM members ANTI JOIN uses USING (entity, member_id)
