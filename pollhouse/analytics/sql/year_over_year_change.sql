WITH months AS {{monthly_party_trend}}
SELECT m.parliament_id, m.party_id, m.publish_month, m.mean_percent,
    y.mean_percent AS year_ago_percent, round(m.mean_percent - y.mean_percent, 9) AS change_points
FROM months m
LEFT JOIN months y ON y.parliament_id = m.parliament_id AND y.party_id = m.party_id
    AND y.publish_month + INTERVAL 12 MONTH = m.publish_month
