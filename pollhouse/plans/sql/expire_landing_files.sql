WITH winners AS (SELECT file_id, count(*) AS entries FROM {{newest_entries}} GROUP BY file_id)
SELECT file_id, entity, landed_at, coalesce(entries, 0) AS winning_entries,
    CASE WHEN epoch_us(max(landed_at) OVER ()) - epoch_us(landed_at) <= 30 * 86400000000 THEN 'recent'
        WHEN entries > 0 THEN 'needed' ELSE 'expired' END AS decision,
    decision <> 'expired' AS retained
FROM landing_files LEFT JOIN winners USING (file_id)
