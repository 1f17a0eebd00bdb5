SELECT * FROM {{enrich_survey_results}} SEMI JOIN parliaments USING (parliament_id)
