-- Each request that has an address and a time, once.
SELECT DISTINCT * FROM ${located_requests} WHERE ip IS NOT NULL AND ts IS NOT NULL
