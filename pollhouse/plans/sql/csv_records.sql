-- Every record of the CSV files, with its fields and its status.
WITH records AS (
    SELECT csv_id, table_name, unnest(regexp_extract_all(body, '([^"\n]|"[^"]*")+')[2:]) AS record
    FROM trusted_csv
), split AS (
    SELECT csv_id, table_name,
        [nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(record || ',', '((?:[^",]|"[^"]*")*),', 1)] AS fields,
        CASE table_name
            WHEN 'surveys' THEN 'iiiiiindddi' WHEN 'parliaments' THEN 'ittt'
            WHEN 'parties' THEN 'itt' ELSE 'it'
        END AS kinds
    FROM records
)
SELECT csv_id, table_name, fields,
    CASE
        WHEN len(fields) <> length(kinds) THEN 'wrong_width'
        WHEN list_bool_and([f IS NULL OR coalesce(CASE kinds[n]
            WHEN 'i' THEN regexp_full_match(f, ' *-?[0-9]{1,18} *')
            WHEN 'n'
                THEN regexp_full_match(f, ' *[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)? *')
                AND isfinite(try_cast(f AS DOUBLE))
            WHEN 'd' THEN regexp_full_match(f, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND year(try_cast(f AS DATE)) > 0
            ELSE true END, false) FOR f, n IN fields]) THEN 'sound'
        ELSE 'bad_value'
    END AS status
FROM split
