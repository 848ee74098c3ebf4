WITH counted AS (
  SELECT track_id, track_name, danceability_percent, energy_percent, streams
  FROM tracks
  WHERE streams IS NOT NULL
    AND danceability_percent BETWEEN 0 AND 100 AND energy_percent BETWEEN 0 AND 100
)
SELECT *
FROM counted track
WHERE NOT EXISTS (
  FROM counted rival
  WHERE rival.danceability_percent >= track.danceability_percent
    AND rival.energy_percent >= track.energy_percent
    AND rival.streams >= track.streams
    AND (rival.danceability_percent > track.danceability_percent
      OR rival.energy_percent > track.energy_percent
      OR rival.streams > track.streams)
)
