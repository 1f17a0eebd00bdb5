WITH centred AS (
    SELECT *, median(pct) OVER peers AS median_percent, count(*) OVER peers AS n
    FROM {{dated_results}}
    WINDOW peers AS (PARTITION BY parliament_id, party_id, publish_quarter)
), scaled AS (
    SELECT *, median(abs(pct - median_percent))
        OVER (PARTITION BY parliament_id, party_id, publish_quarter) AS median_deviation
    FROM centred
)
SELECT survey_id, party_id, parliament_id, survey_result_by_percent, median_percent,
    median_deviation, 0.6745 * (pct - median_percent) / median_deviation AS score
FROM scaled
WHERE n >= 5 AND median_deviation >= 0.000001 AND abs(score) > 3.5
