SELECT try_cast(floor(released_year / 10) * 10 AS INT) AS decade,
  count(*) FILTER (bpm < 90) AS slow,
  count(*) FILTER (bpm BETWEEN 90 AND 119) AS medium,
  count(*) FILTER (bpm BETWEEN 120 AND 149) AS fast,
  count(*) FILTER (bpm >= 150) AS very_fast,
  count(*) FILTER (bpm IS NULL) AS no_tempo,
  sum(energy_percent * streams::DOUBLE) FILTER (streams > 0)
    / sum(streams) FILTER (streams > 0 AND energy_percent IS NOT NULL) AS weighted_energy,
  sum(valence_percent * streams::DOUBLE) FILTER (streams > 0)
    / sum(streams) FILTER (streams > 0 AND valence_percent IS NOT NULL) AS weighted_valence
FROM tracks
GROUP BY decade
