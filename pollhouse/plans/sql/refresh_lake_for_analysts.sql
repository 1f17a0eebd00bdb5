WITH landing_files AS {{analysed_snapshots}},
winners AS MATERIALIZED {{newest_entries}},
surveys AS (SELECT unnest(result_rows, recursive := true) FROM winners),
parliaments AS {{winning_parliaments}},
parties AS {{winning_parties}}
SELECT *, if(parliament_id IN (SELECT parliament_id FROM parliaments), survey_count, 0) AS exported_count
FROM {{monthly_party_trend}}
