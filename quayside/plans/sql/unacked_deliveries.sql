-- Deliveries with no ack and no final (non-requeued) nack or reject.
SELECT DISTINCT delivery_id, broker, vhost, queue, message_id, timezone('UTC', ts) AS ts
FROM messages m
WHERE queue IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM acks a WHERE a.delivery_id = m.delivery_id
    AND (a.outcome = 'ack' OR (a.outcome IN ('nack', 'reject') AND coalesce(a.requeue, true) = false)))
