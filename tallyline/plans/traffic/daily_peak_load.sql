WITH timed AS (
  SELECT DISTINCT *, time_bucket(INTERVAL 5 MINUTE, ts) AS slot FROM requests WHERE ts IS NOT NULL
),
slots AS (
  SELECT slot, count(ts) AS requests, coalesce(sum(bytes), 0)::BIGINT AS bytes
  FROM (
    SELECT day + to_minutes(5 * unnest(range(288))) AS slot
    FROM (SELECT DISTINCT ts::DATE AS day FROM timed)
  )
  LEFT JOIN timed USING (slot)
  GROUP BY slot
),
seconds AS (
  SELECT second::DATE AS day, max(requests) AS peak_per_second
  FROM (SELECT date_trunc('second', ts) AS second, count(*) AS requests FROM timed GROUP BY second)
  GROUP BY day
)
SELECT day, first(slot ORDER BY requests DESC, slot) AS peak_slot, max(requests) AS peak_requests,
  peak_per_second, list(bytes ORDER BY bytes)[274] AS p95_bytes
FROM slots JOIN seconds ON day = slot::DATE
GROUP BY day, peak_per_second
