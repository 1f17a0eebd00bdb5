WITH means AS (
    SELECT parliament_id, party_id, week_start, count(*) AS n, avg(pct) AS mean
    FROM {{dated_results}}
    GROUP BY ALL
), weeks AS (
    SELECT parliament_id, party_id,
        unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week
    FROM means
    GROUP BY parliament_id, party_id
)
SELECT w.parliament_id, w.party_id, week AS week_start,
    CASE WHEN a.week_start = week THEN a.n ELSE 0 END AS survey_count, a.mean AS carried_percent,
    CASE WHEN a.week_start = week THEN a.mean
        ELSE a.mean + (b.mean - a.mean) * (week - a.week_start) / (b.week_start - a.week_start)
    END AS interpolated_percent
FROM weeks w
ASOF JOIN means a
    ON a.parliament_id = w.parliament_id AND a.party_id = w.party_id AND week >= a.week_start
ASOF JOIN means b
    ON b.parliament_id = w.parliament_id AND b.party_id = w.party_id AND week <= b.week_start
