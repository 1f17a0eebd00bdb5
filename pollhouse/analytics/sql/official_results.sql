SELECT DISTINCT * FROM election_results WHERE official_percent BETWEEN 0 AND 100
