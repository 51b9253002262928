-- Share of each queue's deliveries flagged redelivered.
WITH d AS (SELECT DISTINCT delivery_id, broker, vhost, queue, redelivered FROM messages WHERE queue IS NOT NULL)
SELECT broker, vhost, queue, count(*) AS deliveries, count(*) FILTER (WHERE redelivered) AS redelivered,
       CAST(count(*) FILTER (WHERE redelivered) AS DOUBLE) / count(*) AS rate
FROM d GROUP BY broker, vhost, queue
