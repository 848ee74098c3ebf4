SELECT hour(utc)::INT AS hour, count(*) AS requests
FROM ${log_parse_lenient}
LEFT JOIN ${log_times} ON text = timestamp
GROUP BY hour
ORDER BY hour NULLS FIRST
