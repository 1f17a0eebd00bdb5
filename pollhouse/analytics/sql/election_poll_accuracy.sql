WITH official AS {{official_results}}, last_polls AS (
    SELECT r.*, e.election_date
    FROM {{dated_results}} r ASOF JOIN (SELECT DISTINCT parliament_id, election_date FROM official) e
        ON r.parliament_id = e.parliament_id AND r.day < e.election_date
    WHERE institute_id IS NOT NULL AND party_id <> 0
    QUALIFY rank() OVER (
        PARTITION BY r.parliament_id, election_date, institute_id ORDER BY day DESC, survey_id DESC) = 1
), errors AS (
    SELECT parliament_id, election_date, institute_id, party_id, survey_id,
        (election_date - day)::INTEGER AS days_before, pct AS poll_percent, official_percent,
        round(pct - official_percent, 9) AS error_points
    FROM last_polls LEFT JOIN official USING (parliament_id, election_date, party_id)
), means AS (
    SELECT parliament_id, election_date, institute_id, round(avg(abs(error_points)), 9) AS mean_abs_error
    FROM errors GROUP BY ALL
), places AS (
    SELECT *, CASE WHEN mean_abs_error IS NOT NULL THEN
        rank() OVER (PARTITION BY parliament_id, election_date ORDER BY mean_abs_error) END::INTEGER AS place
    FROM means
)
SELECT * FROM errors JOIN places USING (parliament_id, election_date, institute_id)
