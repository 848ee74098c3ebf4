SELECT ip, count(*) AS requests, sum(bytes)::BIGINT AS total_bytes
FROM ${log_parse_lenient}
GROUP BY ip
ORDER BY requests DESC, ip NULLS FIRST
LIMIT 10
