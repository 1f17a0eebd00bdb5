WITH results AS (SELECT * FROM {{dated_results}} WHERE institute_id IS NOT NULL), misses AS (
    SELECT institute_id, election_date, abs(pct - official_percent) AS miss
    FROM results JOIN {{official_results}} USING (parliament_id, party_id)
    WHERE party_id <> 0 AND election_date - day BETWEEN 1 AND 30
), voices AS (
    SELECT parliament_id, party_id, publish_month, institute_id, avg(pct) AS voice FROM results GROUP BY ALL
), ratings AS (
    SELECT v.*, count(miss) AS miss_count, (20 + coalesce(sum(miss), 0)) / (10 + count(miss)) AS rating
    FROM (SELECT DISTINCT institute_id, publish_month FROM voices) v
    LEFT JOIN misses m ON m.institute_id = v.institute_id AND election_date < publish_month
    GROUP BY ALL
)
SELECT parliament_id, party_id, publish_month, count(*) AS institute_count,
    count(*) FILTER (miss_count > 0) AS rated_count, avg(voice) AS mean_percent,
    sum(voice / rating ** 2) / sum(1 / rating ** 2) AS weighted_percent
FROM voices JOIN ratings USING (institute_id, publish_month)
GROUP BY ALL
