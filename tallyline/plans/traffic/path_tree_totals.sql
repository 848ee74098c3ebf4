WITH nodes AS (
  SELECT '/' || array_to_string(segments[1:depth], '/') AS prefix, depth::INT AS depth,
    if(depth > 0, '/' || array_to_string(segments[1:depth - 1], '/'), NULL) AS parent,
    count(*) AS requests, sum(bytes)::BIGINT AS total_bytes
  FROM (
    SELECT *, unnest(range(len(segments) + 1)) AS depth
    FROM (
      SELECT bytes, [segment FOR segment IN string_split(path, '/') IF segment <> ''] AS segments
      FROM ${located_requests}
      WHERE starts_with(url, '/')
    )
  )
  GROUP BY ALL
)
SELECT node.prefix, node.depth, node.requests, node.total_bytes,
  (SELECT count(*) FROM nodes child WHERE child.parent = node.prefix) AS children,
  node.requests / above.requests AS parent_share
FROM nodes node
LEFT JOIN nodes above ON above.prefix = node.parent
