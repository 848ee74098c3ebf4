-- Each page view with the number of its address's visit.
SELECT * EXCLUDE (opens), sum(opens) OVER (PARTITION BY ip ORDER BY ts, request_id) AS visit
FROM (
  SELECT *,
    if(ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts, request_id) <= INTERVAL 1800 SECOND, 0, 1) AS opens
  FROM ${client_requests}
  WHERE method = 'GET' AND status = 200 AND NOT regexp_matches(url, '^/(assets|media|api)/')
)
