SELECT 'access_log' AS input, count(*) AS n_rows FROM access_log
UNION ALL
SELECT 'tracks', count(*) FROM tracks
