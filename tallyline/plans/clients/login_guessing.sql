WITH attempts AS (
  SELECT *,
    lag(status) OVER in_order = 401 AND ts - lag(ts) OVER in_order <= INTERVAL 600 SECOND AS continues,
    lead(status) OVER in_order = 302 AND lead(ts) OVER in_order - ts <= INTERVAL 600 SECOND AS success_follows
  FROM ${client_requests}
  WHERE method = 'POST' AND path = '/login' AND status IN (401, 302)
  WINDOW in_order AS (PARTITION BY ip ORDER BY ts, request_id)
),
failures AS (
  SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY ip ORDER BY ts, request_id) AS run
  FROM attempts
  WHERE status = 401
)
SELECT first(request_id ORDER BY ts, request_id) AS first_request_id, ip,
  min(ts) AS started_at, max(ts) AS ended_at, count(*) AS failures,
  coalesce(last(success_follows ORDER BY ts, request_id), false) AS broke_in
FROM failures
GROUP BY ip, run
HAVING count(*) >= 5
