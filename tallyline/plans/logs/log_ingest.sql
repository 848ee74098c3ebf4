SELECT if(reason IS NULL, timestamp, received_at)::DATE AS day,
  coalesce(reason, 'stored') AS outcome,
  count(*) AS lines,
  (sum(bytes) FILTER (reason IS NULL))::BIGINT AS total_bytes
FROM (SELECT DISTINCT * FROM ${checked_lines})
GROUP BY day, outcome
