SELECT server_name, received_at::DATE AS day,
  count(*) AS lines,
  sum(copies - 1)::BIGINT AS redeliveries,
  count(*) FILTER (lag IS NULL) AS malformed,
  count(*) FILTER (lag > 600) AS late,
  median(lag) AS median_lag_seconds,
  max(lag) AS max_lag_seconds
FROM (
  SELECT line_id, server_name, received_at,
    (epoch_us(received_at) - epoch_us(timestamp)) / 1e6 AS lag, count(*) AS copies
  FROM ${checked_lines}
  GROUP BY ALL
)
GROUP BY server_name, day
