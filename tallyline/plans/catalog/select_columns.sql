SELECT track_name, artists_name, streams, danceability_percent, energy_percent, valence_percent
FROM tracks
