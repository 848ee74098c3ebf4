SELECT method, count(*) AS count
FROM ${log_parse_lenient}
GROUP BY method
ORDER BY count DESC, method NULLS FIRST
