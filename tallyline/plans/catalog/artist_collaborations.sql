WITH credits AS (SELECT *, count(*) OVER (PARTITION BY artist) AS own FROM ${track_credits})
SELECT a.artist AS artist_a, b.artist AS artist_b, count(*) AS tracks,
  sum(a.streams)::BIGINT AS total_streams,
  count(*) / (a.own + b.own - count(*)) AS overlap
FROM credits a
JOIN credits b ON a.track_id = b.track_id AND a.artist < b.artist
GROUP BY a.artist, b.artist, a.own, b.own
