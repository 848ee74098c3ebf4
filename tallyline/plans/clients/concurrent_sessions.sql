WITH sessions AS ${client_sessions},
loads AS (
  SELECT own.started_at, count(*) AS load
  FROM sessions own JOIN sessions other
    ON other.started_at <= own.started_at AND own.started_at < other.ended_at + INTERVAL 1800 SECOND
  GROUP BY own.ip, own.started_at
)
SELECT started_at::DATE AS day, count(*) AS sessions, max(load) AS peak_sessions,
  first(started_at ORDER BY load DESC, started_at) AS peak_at
FROM loads
GROUP BY day
