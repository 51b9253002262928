-- Per queue: deliveries, acked, rejected without an ack, and never acknowledged.
WITH d AS (SELECT DISTINCT delivery_id, broker, vhost, queue FROM messages WHERE queue IS NOT NULL),
a AS (SELECT delivery_id, bool_or(outcome = 'ack') AS has_ack,
             bool_or(outcome IN ('nack', 'reject')) AS has_rej
      FROM acks GROUP BY delivery_id)
SELECT broker, vhost, queue, count(*) AS deliveries,
       count(*) FILTER (WHERE has_ack) AS acked,
       count(*) FILTER (WHERE NOT has_ack AND has_rej) AS rejected,
       count(*) FILTER (WHERE has_ack IS NULL) AS pending
FROM d LEFT JOIN a USING (delivery_id)
GROUP BY broker, vhost, queue
