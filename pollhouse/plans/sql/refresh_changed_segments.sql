WITH before AS (SELECT DISTINCT * FROM surveys),
after AS MATERIALIZED (SELECT * EXCLUDE (file_id) FROM {{upsert_survey_results}}),
added AS (FROM after EXCEPT FROM before),
removed AS (FROM before EXCEPT FROM after)
SELECT parliament_id,
    (SELECT count(*) FROM before WHERE parliament_id = p.parliament_id) AS rows_before,
    (SELECT count(*) FROM after WHERE parliament_id = p.parliament_id) AS rows_after,
    (SELECT count(*) FROM added WHERE parliament_id = p.parliament_id) AS rows_added,
    (SELECT count(*) FROM removed WHERE parliament_id = p.parliament_id) AS rows_removed,
    EXISTS (FROM (FROM added UNION FROM removed) WHERE parliament_id = p.parliament_id) AS rewritten
FROM parliaments p
