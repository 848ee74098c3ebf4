SELECT split_part(path, '/', 2) AS section, count(*) AS requests,
  count(*) FILTER (is_hit) AS hits, hits / count(*) AS hit_rate,
  sum(size)::BIGINT AS total_bytes, sum(if(is_hit, size, 0))::BIGINT AS saved_bytes
FROM (
  SELECT path, greatest(bytes, 0) AS size,
    ts - lag(ts) OVER (PARTITION BY url ORDER BY ts, request_id) <= INTERVAL 600 SECOND AS is_hit
  FROM (SELECT DISTINCT * FROM ${located_requests})
  WHERE method = 'GET' AND status = 200 AND starts_with(url, '/') AND ts IS NOT NULL
)
GROUP BY section
