WITH results AS (
    SELECT *, parliament_shortcut IS NOT DISTINCT FROM 'Union' AS is_national
    FROM {{dated_results}} LEFT JOIN parliaments USING (parliament_id)
), nation AS (
    SELECT party_id, day AS national_date, avg(pct) AS national_percent
    FROM results
    WHERE is_national
    GROUP BY ALL
)
SELECT survey_id, r.party_id, parliament_id, survey_publish_date, national_date, national_percent,
    round(pct - national_percent, 9) AS gap_points
FROM results r
LEFT JOIN nation n ON n.party_id = r.party_id AND national_date BETWEEN day - 30 AND day
WHERE NOT is_national
QUALIFY row_number() OVER (PARTITION BY survey_id, r.party_id ORDER BY national_date DESC) = 1
