WITH ranked AS (
  SELECT ts::DATE AS day, url, count(*) AS hits,
    count(*) / sum(count(*)) OVER (PARTITION BY day) AS share,
    row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, url) AS place
  FROM requests
  WHERE ts IS NOT NULL AND url IS NOT NULL
  GROUP BY day, url
)
SELECT now.day, now.place::INT AS position, now.url, now.hits, now.share,
  earlier.place AS previous_position
FROM ranked now
LEFT JOIN ranked earlier ON earlier.url = now.url AND earlier.day = now.day - 1
WHERE now.place <= 10
