-- Unknown option keys and the number of definitions (without a broker URI) using each.
SELECT key, count(DISTINCT stream_id) AS streams
FROM (SELECT stream_id, unnest(unknown_keys) AS key FROM ({{query(resolve_stream_options)}}))
GROUP BY key
