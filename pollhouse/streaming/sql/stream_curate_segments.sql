SELECT DISTINCT * FROM {{curate_by_parliament}} WHERE survey_id IS NOT NULL
