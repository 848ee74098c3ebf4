WITH contents AS (
  SELECT *, count(*) OVER (PARTITION BY product) AS own
  FROM (SELECT DISTINCT * FROM ${product_views})
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets,
  count(*) / a.own AS confidence_a, count(*) / b.own AS confidence_b,
  count(*) * (SELECT count(DISTINCT (ip, day)) FROM contents) / a.own / b.own AS lift
FROM contents a
JOIN contents b ON a.ip = b.ip AND a.day = b.day AND a.product < b.product
GROUP BY a.product, b.product, a.own, b.own
HAVING count(*) >= 2
