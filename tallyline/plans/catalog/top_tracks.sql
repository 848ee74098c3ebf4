SELECT *
FROM ${select_columns}
ORDER BY streams DESC NULLS LAST, track_name NULLS FIRST, artists_name NULLS FIRST,
  danceability_percent NULLS FIRST, energy_percent NULLS FIRST, valence_percent NULLS FIRST
LIMIT 10
