SELECT ip, session_no, min(ts) AS started_at, max(ts) AS ended_at,
  count(*) AS requests, sum(bytes)::BIGINT AS total_bytes,
  first(url ORDER BY ts, request_id) AS entry_url,
  last(url ORDER BY ts, request_id) AS exit_url
FROM ${session_requests}
GROUP BY ip, session_no
