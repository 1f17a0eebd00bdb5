SELECT * FROM {{enrich_survey_results}} WHERE parliament_shortcut = 'Union'
