SELECT track_name, artists_name, danceability_percent, energy_percent,
  (danceability_percent::DOUBLE + energy_percent) / 2 AS club_score
FROM tracks
ORDER BY club_score DESC NULLS LAST, track_name NULLS FIRST, artists_name NULLS FIRST,
  danceability_percent NULLS FIRST, energy_percent NULLS FIRST
LIMIT 10
