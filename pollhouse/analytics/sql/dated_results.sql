-- The valid results that have a parliament and a publish date.
SELECT * FROM {{valid_results}} WHERE parliament_id IS NOT NULL AND day IS NOT NULL
