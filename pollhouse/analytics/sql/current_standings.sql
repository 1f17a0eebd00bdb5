WITH dated AS (
    SELECT *, max(day) OVER (PARTITION BY parliament_id) AS as_of
    FROM {{dated_results}}
    WHERE institute_id IS NOT NULL
), voices AS (
    SELECT *
    FROM dated
    WHERE day >= as_of - 89
    QUALIFY row_number() OVER (
        PARTITION BY parliament_id, institute_id, party_id ORDER BY day DESC, survey_id DESC) = 1
)
SELECT parliament_id, party_id, as_of, count(*) AS institute_count, avg(pct) AS mean_percent,
    rank() OVER (PARTITION BY parliament_id ORDER BY round(avg(pct), 9) DESC)::INTEGER AS place,
    party_shortcut
FROM voices LEFT JOIN parties USING (party_id)
GROUP BY parliament_id, party_id, as_of, party_shortcut
