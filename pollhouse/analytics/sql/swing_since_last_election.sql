WITH official AS {{official_results}}, polled AS (
    SELECT r.parliament_id, election_date, publish_month, party_id, count(*) AS results, avg(pct) AS mean
    FROM {{dated_results}} r ASOF JOIN (SELECT DISTINCT parliament_id, election_date FROM official) e
        ON r.parliament_id = e.parliament_id AND r.day >= e.election_date
    WHERE party_id <> 0
    GROUP BY ALL
), stood AS (
    SELECT * FROM (SELECT DISTINCT parliament_id, election_date, publish_month FROM polled)
    JOIN official USING (parliament_id, election_date)
    WHERE party_id <> 0
)
SELECT parliament_id, election_date, publish_month, party_id, coalesce(results, 0) AS survey_count,
    round(mean, 9) AS mean_percent, official_percent, round(mean - official_percent, 9) AS swing_points,
    CASE WHEN mean IS NULL THEN 'unpolled'
        WHEN mean_percent >= 5 THEN if(official_percent >= 5, 'stays_in', 'enters')
        ELSE if(official_percent >= 5, 'drops_out', 'stays_out') END AS standing
FROM polled FULL JOIN stood USING (parliament_id, election_date, publish_month, party_id)
