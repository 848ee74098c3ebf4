WITH timed AS (
  SELECT DISTINCT *, time_bucket(INTERVAL 10 MINUTE, ts) AS slot, status BETWEEN 500 AND 599 AS is_error
  FROM requests
  WHERE ts IS NOT NULL
),
bad_slots AS (
  SELECT slot, slot - to_minutes(10 * row_number() OVER (ORDER BY slot)) AS incident
  FROM timed
  GROUP BY slot
  HAVING count(*) FILTER (is_error) >= 2 AND 5 * count(*) FILTER (is_error) >= count(*)
),
affected AS (
  SELECT *, count(*) OVER (PARTITION BY incident, status) AS same_status
  FROM timed JOIN bad_slots USING (slot)
)
SELECT min(slot) AS started_at, max(slot) + INTERVAL 10 MINUTE AS ended_at,
  count(*) AS requests, count(*) FILTER (is_error) AS errors,
  count(DISTINCT ip) FILTER (is_error) AS clients_hit,
  first(status ORDER BY same_status DESC, status) FILTER (is_error) AS top_status
FROM affected
GROUP BY incident
