WITH closing AS (
  SELECT track_id, date_trunc('week', updated_at)::DATE AS week,
    last(streams ORDER BY updated_at, update_id) AS total
  FROM track_updates
  WHERE updated_at IS NOT NULL AND streams IS NOT NULL
  GROUP BY track_id, week
),
gains AS (
  SELECT week, track_id, track_name,
    total - coalesce(lag(total) OVER (PARTITION BY track_id ORDER BY week), streams, 0) AS gain
  FROM closing LEFT JOIN tracks USING (track_id)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY week ORDER BY gain DESC, track_id) AS place FROM gains
)
SELECT now.week, now.place::INT AS position, now.track_id, now.track_name, now.gain,
  earlier.place AS previous_position
FROM ranked now
LEFT JOIN ranked earlier ON earlier.track_id = now.track_id AND earlier.week = now.week - 7
WHERE now.place <= 10
