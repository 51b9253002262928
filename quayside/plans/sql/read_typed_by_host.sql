-- Decodable 32-bit integer bodies of the selected queue.
WITH t AS (SELECT delivery_id, ts, {{text(body)}} AS s FROM messages WHERE broker = 'mq1.north.example:5672' AND vhost = '/' AND queue = 'collector-refund.q41')
SELECT delivery_id, timezone('UTC', ts) AS ts, TRY_CAST(s AS INTEGER) AS value FROM t
WHERE regexp_full_match(s, '[+-]?[0-9]+') AND TRY_CAST(s AS INTEGER) IS NOT NULL
