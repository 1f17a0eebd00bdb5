-- The five dimensions in shared columns.
SELECT 'parliaments' AS entity, parliament_id AS member_id, parliament_name AS name,
    parliament_shortcut AS shortcut, parliament_election AS election
FROM parliaments
UNION ALL SELECT 'parties', *, NULL FROM parties
UNION ALL SELECT 'institutes', *, NULL, NULL FROM institutes
UNION ALL SELECT 'taskers', *, NULL, NULL FROM taskers
UNION ALL SELECT 'methods', *, NULL, NULL FROM methods
