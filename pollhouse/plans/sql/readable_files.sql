-- The landed files whose whole body is one strict JSON object. DuckDB's parser also accepts
-- trailing commas, NaN and Infinity, so the text outside strings is searched for those.
SELECT *
FROM landing_files
WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
  AND NOT regexp_matches(
      regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]|nan|inf', 'i')
