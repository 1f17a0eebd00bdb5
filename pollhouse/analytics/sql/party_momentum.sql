SELECT parliament_id, party_id, publish_year, count(*) AS survey_count,
    round(30 * regr_slope(pct, x), 9) AS points_per_30_days,
    round(regr_intercept(pct, x) + regr_slope(pct, x) * max(x), 9) AS last_fitted_percent
FROM (SELECT *, day - make_date(publish_year, 1, 1) AS x FROM {{dated_results}})
GROUP BY ALL
HAVING count(DISTINCT day) >= 3
