WITH means AS (
    SELECT parliament_id, publish_month, party_id, mean_percent,
        round(mean_percent, 9) >= 5 AS qualifies
    FROM {{monthly_party_trend}}
    WHERE party_id <> 0
), winners AS (
    SELECT parliament_id, publish_month, party_id, divisor
    FROM (SELECT *, unnest(range(1, 200, 2)) AS divisor FROM means WHERE qualifies)
    QUALIFY row_number() OVER (PARTITION BY parliament_id, publish_month
        ORDER BY round(mean_percent / divisor, 9) DESC, party_id) <= 100
)
SELECT means.*, count(divisor)::INTEGER AS seats
FROM means LEFT JOIN winners USING (parliament_id, publish_month, party_id)
GROUP BY ALL
