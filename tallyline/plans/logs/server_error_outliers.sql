WITH servers AS (
  SELECT server_name, utc::DATE AS day, count(*) AS requests,
    count(*) FILTER (status BETWEEN 500 AND 599) AS errors
  FROM (SELECT DISTINCT line_id, timestamp, status FROM ${log_parse_lenient})
  JOIN (SELECT DISTINCT line_id, server_name FROM access_log) USING (line_id)
  JOIN ${log_times} ON text = timestamp
  WHERE status IS NOT NULL
  GROUP BY ALL
),
compared AS (
  SELECT own.*, sum(other.requests) AS other_requests, sum(other.errors) AS other_errors,
    (own.errors + other_errors) / (own.requests + other_requests) AS pooled
  FROM servers own LEFT JOIN servers other ON own.day = other.day AND own.server_name <> other.server_name
  GROUP BY own.server_name, own.day, own.requests, own.errors
)
SELECT server_name, day, requests, errors, errors / requests AS error_rate,
  other_errors / other_requests AS other_error_rate,
  (error_rate - other_error_rate)
    / nullif(sqrt(pooled * (1 - pooled) * (1 / requests + 1 / other_requests)), 0) AS z_score,
  coalesce(z_score > 3, false) AS outlier
FROM compared
