WITH landing_files AS {{landed_snapshots}},
winners AS MATERIALIZED {{newest_entries}},
surveys AS (SELECT unnest(result_rows, recursive := true) FROM winners),
parliaments AS {{winning_parliaments}},
parties AS {{winning_parties}}
SELECT * FROM {{publish_report_table}}
