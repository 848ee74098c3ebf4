SELECT timestamp::DATE AS day, method, status,
  count(*) AS requests,
  sum(bytes)::BIGINT AS total_bytes,
  count(*) FILTER (received_at::DATE > timestamp::DATE) AS late_requests,
  max(received_at)::DATE AS last_delivery
FROM (SELECT DISTINCT * FROM ${checked_lines} WHERE reason IS NULL)
GROUP BY day, method, status
