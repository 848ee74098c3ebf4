SELECT track_id, track_name, artists_name, released_year, streams, in_playlists, updated_at
FROM ${track_states}
QUALIFY NOT removed
  AND row_number() OVER (PARTITION BY track_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
