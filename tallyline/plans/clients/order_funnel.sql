WITH sessions AS (
  SELECT min(ts)::DATE AS day,
    string_agg(
      CASE
        WHEN status IS DISTINCT FROM 200 THEN ''
        WHEN method = 'GET' AND starts_with(path, '/product/') THEN '1'
        WHEN method = 'POST' AND path = '/cart' THEN '2'
        WHEN method = 'GET' AND path = '/checkout' THEN '3'
        WHEN method = 'POST' AND path = '/order' THEN '4'
        ELSE ''
      END, '' ORDER BY ts, request_id
    ) AS steps
  FROM ${session_requests}
  GROUP BY ip, session_no
)
SELECT day, count(*) AS sessions,
  count(*) FILTER (steps LIKE '%1%') AS viewed,
  count(*) FILTER (steps LIKE '%1%2%') AS carted,
  count(*) FILTER (steps LIKE '%1%2%3%') AS checked_out,
  count(*) FILTER (steps LIKE '%1%2%3%4%') AS ordered
FROM sessions
GROUP BY day
