SELECT artist, count(*) AS tracks, count(*) FILTER (artists = 1) AS solo_tracks,
  sum(streams)::BIGINT AS total_streams,
  sum(streams / artists) AS shared_streams,
  first(track_id ORDER BY streams DESC NULLS LAST, track_id) AS top_track_id
FROM ${track_credits}
GROUP BY artist
