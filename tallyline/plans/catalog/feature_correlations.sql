WITH cells AS (
  UNPIVOT (
    SELECT track_id, acousticness_percent, bpm, danceability_percent, energy_percent, in_playlists,
      streams, valence_percent
    FROM tracks
    WHERE acousticness_percent IS NOT NULL AND bpm IS NOT NULL AND danceability_percent IS NOT NULL
      AND energy_percent IS NOT NULL AND in_playlists IS NOT NULL AND streams IS NOT NULL
      AND valence_percent IS NOT NULL
  ) ON COLUMNS(* EXCLUDE track_id) INTO NAME name VALUE value
),
ranked AS (
  SELECT *,
    rank() OVER (PARTITION BY name ORDER BY value)
      + (count(*) OVER (PARTITION BY name, value) - 1) / 2 AS mean_rank
  FROM cells
),
names AS (
  SELECT unnest([
    'acousticness_percent', 'bpm', 'danceability_percent', 'energy_percent', 'in_playlists',
    'streams', 'valence_percent'
  ]) AS name
)
SELECT one.name AS column_a, other.name AS column_b, count(a.track_id) AS tracks,
  nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS pearson,
  nullif(corr(a.mean_rank, b.mean_rank), 'NaN'::DOUBLE) AS spearman
FROM names one
JOIN names other ON one.name < other.name
LEFT JOIN ranked a ON a.name = one.name
LEFT JOIN ranked b ON b.name = other.name AND b.track_id = a.track_id
GROUP BY column_a, column_b
