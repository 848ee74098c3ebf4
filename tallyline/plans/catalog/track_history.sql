WITH instants AS (
  SELECT *
  FROM ${track_states}
  QUALIFY row_number() OVER (PARTITION BY track_id, updated_at ORDER BY update_id DESC) = 1
),
changes AS (
  SELECT *
  FROM instants
  WINDOW in_time AS (PARTITION BY track_id ORDER BY updated_at NULLS FIRST)
  QUALIFY track_name IS DISTINCT FROM lag(track_name) OVER in_time
    OR in_playlists IS DISTINCT FROM lag(in_playlists) OVER in_time
    OR removed IS DISTINCT FROM lag(removed) OVER in_time
)
SELECT track_id, (row_number() OVER in_time)::INT AS version,
  updated_at AS valid_from, lead(updated_at) OVER in_time AS valid_to,
  track_name, in_playlists, removed
FROM changes
WINDOW in_time AS (PARTITION BY track_id ORDER BY updated_at NULLS FIRST)
