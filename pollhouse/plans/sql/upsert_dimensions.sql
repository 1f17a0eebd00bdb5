WITH old AS {{dimension_members}}, new AS MATERIALIZED {{load_dimensions}}
SELECT new.* EXCLUDE (file_id),
    CASE
        WHEN old.entity IS NULL THEN 'inserted'
        WHEN (old.name, old.shortcut, old.election)
            IS DISTINCT FROM (new.name, new.shortcut, new.election) THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM new LEFT JOIN old USING (entity, member_id)
UNION ALL
SELECT *, 'untouched' FROM old ANTI JOIN new USING (entity, member_id)
