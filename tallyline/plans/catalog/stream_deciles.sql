SELECT decile, count(*) AS tracks, min(streams) AS min_streams, max(streams) AS max_streams,
  sum(streams) / nullif(sum(sum(streams)) OVER (), 0) AS stream_share,
  avg(danceability_percent) AS avg_danceability,
  avg(energy_percent) AS avg_energy,
  avg(valence_percent) AS avg_valence
FROM (
  SELECT *,
    (10 * (row_number() OVER (ORDER BY streams DESC, track_id) - 1) // count(*) OVER () + 1)::INT AS decile
  FROM tracks
  WHERE streams >= 0
)
GROUP BY decile
