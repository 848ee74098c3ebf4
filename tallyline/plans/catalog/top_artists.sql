SELECT artists_name, count(*) AS song_count, sum(streams)::BIGINT AS total_streams
FROM tracks
GROUP BY artists_name
ORDER BY song_count DESC, artists_name NULLS FIRST
LIMIT 5
