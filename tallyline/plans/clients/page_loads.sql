WITH resources AS (
  SELECT * FROM ${client_requests} WHERE regexp_matches(url, '^/(assets|media|api)/')
), views AS (
  SELECT * FROM ${client_requests}
  WHERE method = 'GET' AND status = 200 AND NOT regexp_matches(url, '^/(assets|media|api)/')
), owned AS (
  SELECT views.request_id AS view_id, resources.status, resources.bytes
  FROM resources JOIN views
    ON views.ip = resources.ip AND 'https://shop.example' || views.url = resources.referer
    AND resources.ts BETWEEN views.ts AND views.ts + INTERVAL 30 SECOND
  QUALIFY row_number() OVER (PARTITION BY resources.request_id ORDER BY views.ts DESC, views.request_id DESC) = 1
)
SELECT request_id, ip, ts, url, count(view_id) AS resources,
  count(*) FILTER (owned.status BETWEEN 400 AND 599) AS failed,
  coalesce(views.bytes + sum(owned.bytes), views.bytes, sum(owned.bytes))::BIGINT AS total_bytes
FROM views LEFT JOIN owned ON view_id = request_id
GROUP BY request_id, ip, ts, url, views.bytes
