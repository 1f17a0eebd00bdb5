WITH landed AS MATERIALIZED (
    SELECT member_id AS survey_id, result_rows FROM {{newest_entries}} WHERE entity = 'surveys'
), parties_compared AS (
    SELECT survey_id, new, old
    FROM (SELECT *, new.party_id FROM (SELECT survey_id, unnest(result_rows) AS new FROM landed))
    FULL JOIN (SELECT DISTINCT survey_id, party_id, s AS old FROM surveys s)
        USING (survey_id, party_id)
)
SELECT survey_id,
    count(new) FILTER (old IS NULL) AS only_landed,
    count(old) FILTER (new IS NULL) AS only_trusted,
    count(new) FILTER (old IS NOT NULL AND new IS DISTINCT FROM old) AS differing,
    count(new) FILTER (new IS NOT DISTINCT FROM old) AS matching,
    CASE
        WHEN count(new) = 0 AND count(old) = 0 THEN 'empty'
        WHEN count(old) = 0 THEN 'new'
        WHEN count(new) = 0 THEN 'withdrawn'
        WHEN matching = count(*) THEN 'same'
        ELSE 'changed'
    END AS status
FROM landed LEFT JOIN parties_compared USING (survey_id)
GROUP BY survey_id
