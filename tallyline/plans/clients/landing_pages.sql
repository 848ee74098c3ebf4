SELECT path, count(*) FILTER (place = 1) AS entries, count(*) FILTER (place = pages) AS exits,
  count(*) FILTER (pages = 1) AS bounces, avg(pages) FILTER (place = 1) AS avg_pages
FROM (
  SELECT path, row_number() OVER (PARTITION BY ip, visit ORDER BY ts, request_id) AS place,
    count(*) OVER (PARTITION BY ip, visit) AS pages
  FROM ${visit_pages}
)
WHERE place IN (1, pages)
GROUP BY path
