WITH marked AS (
    SELECT *, (name, shortcut, election) IS DISTINCT FROM lag((name, shortcut, election))
        OVER (PARTITION BY entity, member_id ORDER BY landed_at, file_id) AS starts
    FROM {{checked_entries}}
    WHERE entity <> 'surveys' AND reason IS NULL
), numbered AS (
    SELECT *, count_if(starts)
        OVER (PARTITION BY entity, member_id ORDER BY landed_at, file_id)::INTEGER AS version
    FROM marked
)
SELECT entity, member_id, version, name, shortcut, election, min(landed_at) AS valid_from,
    lead(min(landed_at)) OVER (PARTITION BY entity, member_id ORDER BY version) AS valid_to,
    count(*) AS deliveries
FROM numbered
GROUP BY entity, member_id, version, name, shortcut, election
