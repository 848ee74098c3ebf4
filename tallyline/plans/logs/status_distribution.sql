SELECT status, count(*) AS count
FROM ${log_parse_lenient}
GROUP BY status
ORDER BY count DESC, status NULLS FIRST
