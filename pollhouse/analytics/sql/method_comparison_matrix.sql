SELECT parliament_id, party_id, publish_year, sum(n)::BIGINT AS survey_count,
    map(list(label), list(mean)) AS mean_by_method, round(max(mean) - min(mean), 9) AS method_gap
FROM (
    SELECT parliament_id, party_id, publish_year, coalesce(method_name, 'unknown') AS label,
        count(*) AS n, avg(pct) AS mean
    FROM {{dated_results}} LEFT JOIN methods USING (method_id)
    GROUP BY ALL
)
GROUP BY ALL
