SELECT range_id, network_name, network_kind, country,
  count(*) AS requests, count(DISTINCT ip) AS clients, sum(bytes)::BIGINT AS total_bytes
FROM requests
LEFT JOIN ${address_owners} USING (ip)
LEFT JOIN ip_ranges USING (range_id)
GROUP BY ALL
