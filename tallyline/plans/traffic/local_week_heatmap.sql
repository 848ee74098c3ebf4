WITH clocks AS (
  SELECT timezone('Europe/Berlin', timezone('UTC', ts)) AS clock, bytes
  FROM requests
  WHERE ts IS NOT NULL
)
SELECT weekday::INT AS weekday, hour::INT AS hour, count(clock) AS requests,
  coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
  count(clock) / nullif((SELECT count(*) FROM clocks), 0) AS share
FROM (SELECT range // 24 + 1 AS weekday, range % 24 AS hour FROM range(168))
LEFT JOIN clocks ON isodow(clock) = weekday AND hour(clock) = hour
GROUP BY ALL
