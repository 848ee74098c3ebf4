SELECT track_id, track_name, artists_name, streams,
  (danceability_percent::DOUBLE + energy_percent) / 2 AS club_score,
  CASE
    WHEN bpm < 90 THEN 'Slow (< 90)'
    WHEN bpm < 120 THEN 'Medium (90-120)'
    WHEN bpm < 150 THEN 'Fast (120-150)'
    ELSE 'Very Fast (150+)'
  END AS bpm_range
FROM tracks
