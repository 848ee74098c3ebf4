-- One row per track and artist credited on it.
SELECT *, count(*) OVER (PARTITION BY track_id) AS artists
FROM (
  SELECT DISTINCT track_id, streams, trim(unnest(string_split(artists_name, ',')), ' ') AS artist
  FROM tracks
)
WHERE artist <> ''
