-- Each consumer's share of its queue's acknowledged deliveries.
WITH d AS (SELECT DISTINCT delivery_id, broker, vhost, queue FROM messages WHERE queue IS NOT NULL),
a AS (SELECT DISTINCT a.delivery_id, a.consumer_tag, d.broker, d.vhost, d.queue
      FROM acks a JOIN d USING (delivery_id) WHERE a.outcome = 'ack'),
q AS (SELECT broker, vhost, queue, count(DISTINCT delivery_id) AS total FROM a GROUP BY ALL)
SELECT broker, vhost, queue, consumer_tag, count(*) AS acked, CAST(count(*) AS DOUBLE) / any_value(total) AS share
FROM a JOIN q USING (broker, vhost, queue) GROUP BY broker, vhost, queue, consumer_tag
