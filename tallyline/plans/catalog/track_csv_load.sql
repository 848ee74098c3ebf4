SELECT line_id,
  max(text) FILTER (clean_name = 'track_name') AS track_name,
  max(text) FILTER (clean_name = 'artists_name') AS artists_name,
  (max(number) FILTER (clean_name = 'released_year'))::INT AS released_year,
  max(number) FILTER (clean_name = 'streams') AS streams,
  (max(number) FILTER (clean_name = 'in_playlists'))::INT AS in_playlists,
  (max(number) FILTER (clean_name = 'bpm'))::INT AS bpm,
  (max(number) FILTER (clean_name = 'danceability_percent'))::INT AS danceability_percent,
  (max(number) FILTER (clean_name = 'energy_percent'))::INT AS energy_percent,
  (max(number) FILTER (clean_name = 'valence_percent'))::INT AS valence_percent,
  (max(number) FILTER (clean_name = 'acousticness_percent'))::INT AS acousticness_percent
FROM ${csv_values}
GROUP BY line_id
