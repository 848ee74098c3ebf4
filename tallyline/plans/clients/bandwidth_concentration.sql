WITH clients AS (
  SELECT ip, count(*) AS requests, coalesce(sum(bytes) FILTER (bytes > 0), 0)::BIGINT AS total_bytes
  FROM (SELECT DISTINCT * FROM requests WHERE ip IS NOT NULL)
  GROUP BY ip
)
SELECT *, row_number() OVER ranking AS position,
  sum(total_bytes) OVER ranking / nullif(sum(total_bytes) OVER (), 0) AS cumulative_share,
  5 * (sum(total_bytes) OVER ranking - total_bytes) < 4 * sum(total_bytes) OVER () AS heavy
FROM clients
WINDOW ranking AS (ORDER BY total_bytes DESC, ip)
