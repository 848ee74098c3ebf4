SELECT ip, count(*) AS requests, max(load) AS peak_load,
  first(ts ORDER BY load DESC, ts) AS peak_at,
  count(*) FILTER (load > 30) AS over_limit
FROM (
  SELECT ip, ts,
    count(*) OVER (PARTITION BY ip ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING) AS load
  FROM ${client_requests}
)
GROUP BY ip
