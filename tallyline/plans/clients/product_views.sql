SELECT ip, ts::DATE AS day, path[10:] AS product
FROM ${client_requests}
WHERE method = 'GET' AND status = 200 AND regexp_full_match(path, '/product/[0-9]+')
  AND NOT regexp_matches(lower(user_agent), 'bot|spider|crawl')
