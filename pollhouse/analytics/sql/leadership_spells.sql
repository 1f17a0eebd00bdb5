WITH leaders AS (
    SELECT parliament_id, week_start, party_id
    FROM {{dated_results}}
    WHERE party_id <> 0
    GROUP BY parliament_id, week_start, party_id
    QUALIFY row_number() OVER (
        PARTITION BY parliament_id, week_start ORDER BY round(avg(pct), 9) DESC, party_id) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY parliament_id ORDER BY week_start)
        - row_number() OVER (PARTITION BY parliament_id, party_id ORDER BY week_start) AS island
    FROM leaders
)
SELECT parliament_id, min(week_start) AS first_week, max(week_start) AS last_week, party_id,
    count(*) AS week_count,
    lag(party_id) OVER (PARTITION BY parliament_id ORDER BY min(week_start)) AS previous_party_id
FROM islands
GROUP BY parliament_id, party_id, island
