-- Delays of later deliveries after each message's first, per queue.
WITH d AS (SELECT DISTINCT delivery_id, broker, vhost, queue, message_id, ts FROM messages
           WHERE queue IS NOT NULL AND message_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY broker, vhost, queue, message_id ORDER BY ts, delivery_id) AS k,
             min(ts) OVER (PARTITION BY broker, vhost, queue, message_id) AS first_ts FROM d)
SELECT broker, vhost, queue, count(*) AS redeliveries,
       CAST(sum(epoch_us(ts) - epoch_us(first_ts)) AS DOUBLE) / count(*) / 1e6 AS avg_delay_s,
       max((epoch_us(ts) - epoch_us(first_ts)) / 1e6) AS max_delay_s
FROM r WHERE k > 1 GROUP BY ALL
