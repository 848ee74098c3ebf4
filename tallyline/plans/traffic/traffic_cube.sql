SELECT
  coalesce(nullif(concat_ws(',',
    if(grouping(day) = 0, 'day', NULL),
    if(grouping(method) = 0, 'method', NULL),
    if(grouping(status_class) = 0, 'status_class', NULL)
  ), ''), 'all') AS grouped_by,
  day, method, status_class,
  count(*) AS requests, count(DISTINCT ip) AS clients, sum(bytes)::BIGINT AS total_bytes
FROM (
  SELECT *, ts::DATE AS day,
    if(status BETWEEN 100 AND 599, (status // 100) || 'xx', NULL) AS status_class
  FROM requests
)
GROUP BY CUBE (day, method, status_class)
HAVING count(*) > 0
