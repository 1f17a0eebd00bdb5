WITH files AS (
    SELECT timezone('UTC', landed_at)::DATE AS day FROM landing_files WHERE entity = 'surveys'
), days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS run_date FROM files
), entries AS (
    SELECT member_id, landed_at, file_id, timezone('UTC', landed_at)::DATE AS day,
        len(result_rows) AS size
    FROM {{checked_entries}}
    WHERE entity = 'surveys' AND reason IS NULL
), states AS (
    SELECT run_date, member_id, min(day) AS first_day, arg_max(size, (landed_at, file_id)) AS size
    FROM days LEFT JOIN entries ON day <= run_date
    GROUP BY ALL
)
SELECT run_date,
    (SELECT count(*) FROM files WHERE day = run_date) AS file_count,
    count(*) FILTER (first_day = run_date) AS new_surveys,
    count(*) FILTER (size > 0) AS survey_count,
    coalesce(sum(size), 0)::BIGINT AS row_count
FROM states
GROUP BY run_date
