WITH timed AS (SELECT *, ts::DATE AS day FROM requests WHERE ts IS NOT NULL),
first_days AS (SELECT ip, min(day) AS first_day FROM timed GROUP BY ip)
SELECT day, count(*) AS requests, sum(bytes)::BIGINT AS total_bytes,
  count(*) FILTER (status BETWEEN 500 AND 599) / count(*) AS error_rate,
  count(DISTINCT ip) AS clients,
  count(DISTINCT ip) FILTER (first_day = day) AS new_clients,
  (SELECT count(DISTINCT ip) FROM timed past WHERE past.day BETWEEN timed.day - 6 AND timed.day)
    AS clients_7d
FROM timed LEFT JOIN first_days USING (ip)
GROUP BY day
