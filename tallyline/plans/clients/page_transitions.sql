SELECT from_route, to_route, count(*) AS transitions,
  count(*) / sum(count(*)) OVER (PARTITION BY from_route) AS probability,
  avg(seconds) AS avg_seconds
FROM (
  SELECT route AS from_route, lead(route) OVER in_visit AS to_route,
    (epoch_us(lead(ts) OVER in_visit) - epoch_us(ts)) / 1e6 AS seconds
  FROM ${visit_pages}
  WINDOW in_visit AS (PARTITION BY ip, visit ORDER BY ts, request_id)
)
GROUP BY from_route, to_route
