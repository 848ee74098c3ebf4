SELECT lower(regexp_extract(user_agent, '(?i)[a-z0-9_-]*(?:bot|spider|crawl)[a-z0-9_-]*')) AS crawler,
  count(*) AS requests, count(DISTINCT ip) AS clients,
  count(*) FILTER (is_ipv4 AND network_kind IS DISTINCT FROM 'crawler') AS unverified_requests,
  count(DISTINCT ip) FILTER (is_ipv4 AND network_kind IS DISTINCT FROM 'crawler') AS unverified_clients,
  sum(bytes) FILTER (is_ipv4 AND network_kind IS DISTINCT FROM 'crawler')::BIGINT AS unverified_bytes,
  count(*) FILTER (NOT is_ipv4) AS unchecked_requests
FROM (
  SELECT *, coalesce(regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
    AND list_max(try_cast(string_split(ip, '.') AS BIGINT[])) <= 255, false) AS is_ipv4
  FROM requests
)
LEFT JOIN ${address_owners} USING (ip)
LEFT JOIN ip_ranges USING (range_id)
WHERE regexp_matches(lower(user_agent), 'bot|spider|crawl')
GROUP BY crawler
