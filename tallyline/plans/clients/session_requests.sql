-- Each request with the number of its address's session.
SELECT * EXCLUDE (opens), (sum(opens) OVER (PARTITION BY ip ORDER BY ts, request_id))::INT AS session_no
FROM (
  SELECT *,
    if(ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts, request_id) <= INTERVAL 1800 SECOND, 0, 1) AS opens
  FROM ${client_requests}
)
