WITH RECURSIVE days AS MATERIALIZED (
    SELECT parliament_id, party_id, day,
        sum(pct * total_surveyees) / sum(total_surveyees) AS observed,
        2500 / sum(total_surveyees) AS noise,
        row_number() OVER (PARTITION BY parliament_id, party_id ORDER BY day) AS step
    FROM {{dated_results}}
    WHERE total_surveyees > 0
    GROUP BY parliament_id, party_id, day
), filtered AS (
    SELECT *, observed AS smoothed, noise AS variance FROM days WHERE step = 1
    UNION ALL
    SELECT * EXCLUDE (before, v), before + v / (v + noise) * (observed - before),
        v / (v + noise) * noise
    FROM (
        SELECT d.*, f.smoothed AS before, f.variance + 0.02 * (d.day - f.day) AS v
        FROM filtered f
        JOIN days d ON d.parliament_id = f.parliament_id AND d.party_id = f.party_id
            AND d.step = f.step + 1
    )
)
SELECT parliament_id, party_id, day AS survey_publish_date, observed AS observed_percent,
    smoothed AS smoothed_percent, variance
FROM filtered
