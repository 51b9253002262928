-- Messages whose every delivery (two or more) was rejected with requeue and none acknowledged.
WITH d AS (SELECT DISTINCT delivery_id, broker, vhost, queue, message_id, ts FROM messages
           WHERE queue IS NOT NULL AND message_id IS NOT NULL),
a AS (SELECT delivery_id,
             bool_or(outcome IN ('nack', 'reject') AND coalesce(requeue, true)) AS requeued,
             bool_or(outcome = 'ack') AS acked
      FROM acks GROUP BY delivery_id)
SELECT broker, vhost, queue, message_id, count(*) AS deliveries,
       timezone('UTC', min(ts)) AS first_ts, timezone('UTC', max(ts)) AS last_ts
FROM d LEFT JOIN a USING (delivery_id)
GROUP BY broker, vhost, queue, message_id
HAVING count(*) >= 2 AND count(*) FILTER (WHERE requeued) = count(*) AND count(*) FILTER (WHERE acked) = 0
