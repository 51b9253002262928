-- Each queued message with its deliveries and its final fate.
WITH d AS (SELECT DISTINCT delivery_id, broker, vhost, queue, message_id, body, ts FROM messages WHERE queue IS NOT NULL),
a AS (
  SELECT delivery_id, min(acked_at) FILTER (outcome = 'ack') AS done_at,
         min(acked_at) FILTER (outcome IN ('nack', 'reject') AND NOT coalesce(requeue, true)) AS dead_at
  FROM acks GROUP BY delivery_id),
m AS (
  SELECT min(delivery_id) AS first_delivery_id, broker, vhost, queue, message_id, count(*) AS deliveries, min(ts) AS first_ts,
         min(done_at) AS done_at, min(dead_at) AS dead_at
  FROM d LEFT JOIN a USING (delivery_id)
  GROUP BY broker, vhost, queue, message_id, body, CASE WHEN message_id IS NULL THEN delivery_id END)
SELECT first_delivery_id, broker, vhost, queue, message_id, deliveries, first_ts,
       CASE WHEN done_at IS NOT NULL THEN 'done' WHEN dead_at IS NOT NULL THEN 'dead' ELSE 'waiting' END AS fate,
       coalesce(done_at, dead_at) AS settled_at, date_diff('microsecond', first_ts, coalesce(done_at, dead_at)) / 1e6 AS took_s
FROM m
