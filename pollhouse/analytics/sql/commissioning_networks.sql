WITH RECURSIVE links AS (
    SELECT DISTINCT institute_id, tasker_id
    FROM surveys
    WHERE institute_id IS NOT NULL AND tasker_id IS NOT NULL
), neighbours AS (
    SELECT DISTINCT a.institute_id, b.institute_id AS neighbour
    FROM links a JOIN links b USING (tasker_id)
), reached (institute_id, origin) AS (
    SELECT institute_id, institute_id FROM neighbours GROUP BY ALL HAVING min(neighbour) = institute_id
    UNION
    SELECT neighbour, origin FROM reached JOIN neighbours USING (institute_id)
), members AS (
    SELECT 'institutes' AS entity, institute_id AS member_id, min(origin) AS network_id
    FROM reached
    GROUP BY institute_id
    UNION ALL
    SELECT 'taskers', tasker_id, min(origin)
    FROM reached JOIN links USING (institute_id)
    GROUP BY tasker_id
)
SELECT *, count(*) FILTER (entity = 'institutes') OVER network AS institute_count,
    count(*) FILTER (entity = 'taskers') OVER network AS tasker_count
FROM members
WINDOW network AS (PARTITION BY network_id)
