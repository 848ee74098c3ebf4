-- The state of each track as stored and after each of its dated updates.
SELECT track_id, updated_at, update_id, removed,
  last_value(track_name IGNORE NULLS) OVER so_far AS track_name,
  last_value(artists_name IGNORE NULLS) OVER so_far AS artists_name,
  last_value(released_year IGNORE NULLS) OVER so_far AS released_year,
  last_value(streams IGNORE NULLS) OVER so_far AS streams,
  last_value(in_playlists IGNORE NULLS) OVER so_far AS in_playlists
FROM (
  SELECT *, false AS removed FROM tracks
  UNION ALL BY NAME
  SELECT DISTINCT * REPLACE (coalesce(removed, false) AS removed)
  FROM track_updates
  WHERE updated_at IS NOT NULL
)
WINDOW so_far AS (PARTITION BY track_id ORDER BY updated_at NULLS FIRST, update_id)
