WITH members AS MATERIALIZED (
    SELECT * FROM {{csv_records}} WHERE status = 'sound' AND table_name <> 'surveys'
), surveys AS (
    SELECT * EXCLUDE (csv_id, status) FROM {{read_surveys_csv}} WHERE status = 'sound'
), parliaments AS (
    SELECT DISTINCT fields[1]::BIGINT AS parliament_id, fields[2] AS parliament_name,
        fields[3] AS parliament_shortcut, fields[4] AS parliament_election
    FROM members
    WHERE table_name = 'parliaments'
), parties AS (
    SELECT DISTINCT fields[1]::BIGINT AS party_id, fields[2] AS party_name,
        fields[3] AS party_shortcut
    FROM members
    WHERE table_name = 'parties'
)
SELECT 'curated' AS target, parliament_id AS segment_id, COLUMNS('^survey_.*(percent|date)$'),
    total_surveyees, party_name, party_shortcut, parliament_shortcut
FROM {{curate_by_parliament}}
UNION ALL
SELECT 'report', NULL, * FROM {{publish_report_table}}
