WITH results AS (SELECT * FROM {{dated_results}} WHERE institute_id IS NOT NULL),
deviations AS (
    SELECT r.survey_id, r.institute_id, party_id, any_value(r.pct) - avg(peer.pct) AS deviation
    FROM results r JOIN results peer USING (parliament_id, party_id, publish_month)
    WHERE peer.institute_id <> r.institute_id
    GROUP BY ALL
)
SELECT institute_id, party_id, count(*) AS result_count, round(avg(deviation), 9) AS house_effect,
    round(stddev_samp(deviation), 9) AS spread
FROM deviations
GROUP BY ALL
