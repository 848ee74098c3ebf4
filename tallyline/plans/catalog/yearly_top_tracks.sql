SELECT released_year,
  (row_number() OVER (PARTITION BY released_year ORDER BY streams DESC, track_id))::INT AS position,
  track_id, track_name, artists_name, streams,
  streams / nullif(sum(streams) OVER (PARTITION BY released_year), 0) AS year_share
FROM tracks
WHERE released_year IS NOT NULL AND streams >= 0
QUALIFY position <= 10
