SELECT * EXCLUDE (sizes),
  sizes[(len(sizes) * 50 + 99) // 100] AS p50_bytes,
  sizes[(len(sizes) * 95 + 99) // 100] AS p95_bytes,
  sizes[(len(sizes) * 99 + 99) // 100] AS p99_bytes
FROM (
  SELECT route, count(*) AS requests,
    count(*) FILTER (status BETWEEN 200 AND 299) AS ok,
    count(*) FILTER (status BETWEEN 300 AND 399) AS redirects,
    count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
    list(bytes ORDER BY bytes) FILTER (bytes IS NOT NULL) AS sizes
  FROM ${located_requests}
  WHERE url IS NOT NULL
  GROUP BY route
)
