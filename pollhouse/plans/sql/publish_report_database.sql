SELECT * FROM {{publish_report_table}}
