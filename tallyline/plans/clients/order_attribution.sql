WITH timeline AS ${client_requests},
orders AS (SELECT * FROM timeline WHERE method = 'POST' AND status = 200 AND path = '/order'),
touches AS (
  SELECT * FROM timeline
  WHERE referer NOT IN ('', '-') AND NOT starts_with(referer, 'https://shop.example/')
)
SELECT o.request_id, o.ip, o.ts AS ordered_at,
  t.request_id AS touch_request_id, t.ts AS touched_at, t.referer
FROM orders o
LEFT JOIN touches t ON t.ip = o.ip AND t.ts >= o.ts - INTERVAL 604800 SECOND
  AND (t.ts < o.ts OR (t.ts = o.ts AND t.request_id < o.request_id))
QUALIFY row_number() OVER (PARTITION BY o.request_id ORDER BY t.ts DESC, t.request_id DESC) = 1
