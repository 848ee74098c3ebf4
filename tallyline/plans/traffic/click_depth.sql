WITH RECURSIVE clicks AS ${clicks},
pages AS (SELECT src AS page FROM clicks UNION SELECT dst FROM clicks),
reached(page, depth, via) USING KEY (page) AS (
  SELECT page, 0, NULL::VARCHAR FROM pages WHERE page = '/'
  UNION ALL
  SELECT dst, min(depth) + 1, min(src)
  FROM reached JOIN clicks ON src = page
  WHERE dst NOT IN (SELECT page FROM recurring.reached)
  GROUP BY dst
)
SELECT page, depth, via FROM pages LEFT JOIN reached USING (page)
