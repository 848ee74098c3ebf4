SELECT sign(sum(streams)) * ((200 * abs(sum(streams)) + count(streams)) // (2 * count(streams))) / 100
  AS average_streams
FROM tracks
