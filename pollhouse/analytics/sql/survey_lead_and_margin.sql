WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY survey_id ORDER BY pct DESC, party_id) AS place
    FROM {{valid_results}}
    WHERE party_id <> 0
)
SELECT survey_id, a.party_id AS leader_id, b.party_id AS runner_up_id,
    round(a.pct - b.pct, 9) AS lead_points,
    CASE WHEN a.total_surveyees >= 1
        THEN 1.96 * sqrt((100 * (a.pct + b.pct) - (a.pct - b.pct) ^ 2) / a.total_surveyees)
    END AS margin_points,
    lead_points > margin_points AS clear_lead
FROM placed a JOIN placed b USING (survey_id)
WHERE a.place = 1 AND b.place = 2
