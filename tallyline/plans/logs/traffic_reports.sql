SELECT 'http_methods_distribution' AS report,
  row_number() OVER (ORDER BY count DESC, method)::INT AS position,
  method AS item, count AS requests, NULL::BIGINT AS total_bytes
FROM ${method_distribution}
UNION ALL
SELECT 'response_code_distribution', row_number() OVER (ORDER BY count DESC, status NULLS FIRST)::INT,
  status::VARCHAR, count, NULL
FROM ${status_distribution}
UNION ALL
SELECT 'top_10_ip_addresses', row_number() OVER (ORDER BY requests DESC, ip)::INT,
  ip, requests, total_bytes
FROM ${top_ips}
UNION ALL
SELECT 'hourly_traffic_pattern', row_number() OVER (ORDER BY hour NULLS FIRST)::INT,
  hour::VARCHAR, requests, NULL
FROM ${hourly_traffic}
UNION ALL
SELECT 'top_10_accessed_urls', row_number() OVER (ORDER BY hits DESC, url)::INT, url, hits, NULL
FROM ${top_urls}
