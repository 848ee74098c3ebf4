WITH hours AS (
  SELECT hour_start, count(ts) AS requests
  FROM (
    SELECT day + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT ts::DATE AS day FROM requests WHERE ts IS NOT NULL)
  )
  LEFT JOIN requests ON date_trunc('hour', ts) = hour_start
  GROUP BY hour_start
),
usual AS (SELECT *, median(requests) OVER (PARTITION BY hour(hour_start)) AS expected FROM hours)
SELECT *,
  (requests - expected)
    / greatest(median(abs(requests - expected)) OVER (PARTITION BY hour(hour_start)), 1) AS score,
  abs(score) > 5 AS anomaly
FROM usual
