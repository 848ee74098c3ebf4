WITH RECURSIVE credits AS ${track_credits},
links AS (
  SELECT DISTINCT a.artist AS one, b.artist AS other
  FROM credits a JOIN credits b USING (track_id)
),
-- A circle's name spreads from the artists who have no lower neighbour.
reached(artist, origin) AS (
  SELECT one, one FROM links GROUP BY one HAVING one = min(other)
  UNION
  SELECT other, origin FROM reached JOIN links ON one = artist WHERE other > origin
),
circles AS (SELECT artist, min(origin) AS circle FROM reached GROUP BY artist),
sizes AS (
  SELECT circle, count(DISTINCT artist) AS circle_artists, count(DISTINCT track_id) AS circle_tracks
  FROM circles JOIN credits USING (artist)
  GROUP BY circle
)
SELECT artist, circle, circle_artists, circle_tracks FROM circles JOIN sizes USING (circle)
