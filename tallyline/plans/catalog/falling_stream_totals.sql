WITH totals AS (
  SELECT track_id, updated_at, last(streams ORDER BY update_id) AS streams
  FROM track_updates
  WHERE updated_at IS NOT NULL AND streams IS NOT NULL
  GROUP BY track_id, updated_at
  UNION ALL
  SELECT track_id, NULL, streams FROM tracks
)
SELECT track_id, count(*) AS drops, sum(lost)::BIGINT AS streams_lost,
  max(lost) AS largest_drop, max(updated_at) AS last_drop_at
FROM (
  SELECT *, lag(streams) OVER (PARTITION BY track_id ORDER BY updated_at NULLS FIRST) - streams AS lost
  FROM totals
)
WHERE lost > 0
GROUP BY track_id
