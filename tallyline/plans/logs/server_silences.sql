WITH lines AS (SELECT DISTINCT line_id, server_name, received_at FROM access_log),
silences AS (
  SELECT server_name,
    lag(received_at) OVER (PARTITION BY server_name ORDER BY received_at) AS silent_from,
    received_at AS silent_until
  FROM lines
  QUALIFY epoch_us(silent_until) - epoch_us(silent_from) > 3600000000
)
SELECT silences.*, count(line_id) AS other_lines
FROM silences
LEFT JOIN lines ON received_at > silent_from AND received_at < silent_until
GROUP BY ALL
