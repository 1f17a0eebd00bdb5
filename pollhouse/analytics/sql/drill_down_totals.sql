SELECT (3 - bit_count(grouping(parliament_id, party_id, publish_year)))::INTEGER AS depth,
    parliament_id, party_id, publish_year, count(*) AS result_count,
    count(DISTINCT survey_id) AS survey_count, avg(pct) AS mean_percent
FROM {{valid_results}}
GROUP BY ROLLUP (parliament_id, party_id, publish_year)
HAVING count(*) > 0
