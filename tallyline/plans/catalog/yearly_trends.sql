-- Means are rounded in whole numbers, since a double cannot hold 1.005.
SELECT released_year,
  sign(sum(danceability_percent)) * ((200 * abs(sum(danceability_percent)) + count(danceability_percent))
    // (2 * count(danceability_percent))) / 100 AS avg_danceability,
  sign(sum(energy_percent)) * ((200 * abs(sum(energy_percent)) + count(energy_percent))
    // (2 * count(energy_percent))) / 100 AS avg_energy,
  sign(sum(valence_percent)) * ((200 * abs(sum(valence_percent)) + count(valence_percent))
    // (2 * count(valence_percent))) / 100 AS avg_valence,
  count(*) AS number_of_songs
FROM tracks
GROUP BY released_year
ORDER BY released_year NULLS FIRST
