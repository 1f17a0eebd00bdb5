WITH shares AS (
    SELECT parliament_id, publish_month, party_id,
        mean_percent / sum(mean_percent) OVER one_month AS share
    FROM {{monthly_party_trend}}
    WINDOW one_month AS (PARTITION BY parliament_id, publish_month)
    QUALIFY sum(mean_percent) OVER one_month > 0
), months AS (
    SELECT parliament_id, publish_month, count(*) AS party_count,
        1 / sum(share * share) AS effective_parties,
        lag(publish_month) OVER (PARTITION BY parliament_id ORDER BY publish_month) AS previous_month
    FROM shares
    GROUP BY parliament_id, publish_month
), differences AS (
    SELECT m.*, party_id,
        sum(CASE WHEN s.publish_month = m.publish_month THEN share ELSE -share END) AS difference
    FROM months m JOIN shares s USING (parliament_id)
    WHERE s.publish_month IN (m.publish_month, previous_month)
    GROUP BY ALL
)
SELECT * EXCLUDE (party_id, difference),
    CASE WHEN count(previous_month) > 0 THEN round(50 * sum(abs(difference)), 9) END AS volatility
FROM differences
GROUP BY ALL
