-- Exchange copies from the subscription time on.
SELECT delivery_id, seq, timezone('UTC', ts) AS ts, body AS value FROM messages
WHERE queue IS NULL AND broker = 'mq1.north.example:5672' AND vhost = '/' AND exchange = 'shop.order.created'
  AND ts >= TIMESTAMPTZ '2025-06-04 00:00:00+00'
