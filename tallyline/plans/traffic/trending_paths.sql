WITH served AS (
  SELECT path, max(ts::DATE) OVER () - ts::DATE AS age
  FROM ${located_requests}
  WHERE status = 200 AND ts IS NOT NULL AND url IS NOT NULL
),
weeks AS (
  SELECT path, count(*) FILTER (age < 7) AS this_week,
    count(*) FILTER (age BETWEEN 7 AND 13) AS last_week,
    (this_week + 10) / (last_week + 10) AS growth
  FROM served
  GROUP BY path
)
SELECT (row_number() OVER (ORDER BY growth DESC, path))::INT AS position, *
FROM weeks
WHERE this_week > 0
QUALIFY position <= 100
