-- Every request with the path of its URL, and that path with its ids folded.
SELECT *, split_part(url, '?', 1) AS path,
  array_to_string([
    if(regexp_full_match(segment, '[0-9]+'), '{id}', segment) FOR segment IN string_split(path, '/')
  ], '/') AS route
FROM requests
