-- Text of the exchange subscription named by a URI on the default vhost.
SELECT delivery_id, timezone('UTC', ts) AS ts, {{text(body)}} AS value FROM messages
WHERE queue IS NULL AND broker = 'mq1.north.example:5672' AND vhost = '/' AND exchange = 'shop.order.created'
  AND ts >= TIMESTAMPTZ '2025-06-04 00:00:00+00'
