-- Hourly received, settled and depth per queue, every hour from first to last delivery.
WITH d AS (SELECT DISTINCT delivery_id, broker, vhost, queue, ts FROM messages WHERE queue IS NOT NULL),
s AS (SELECT delivery_id, min(acked_at) AS settled_at FROM acks GROUP BY delivery_id),
ds AS (SELECT d.*, s.settled_at FROM d LEFT JOIN s USING (delivery_id)),
span AS (SELECT broker, vhost, queue, date_trunc('hour', timezone('UTC', min(ts))) + INTERVAL 1 HOUR AS lo,
                date_trunc('hour', timezone('UTC', max(ts))) + INTERVAL 1 HOUR AS hi FROM d GROUP BY ALL),
h AS (SELECT broker, vhost, queue, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_end FROM span)
SELECT h.broker, h.vhost, h.queue, h.hour_end,
       count(ds.delivery_id) FILTER (WHERE timezone('UTC', ds.ts) < h.hour_end) AS received,
       count(ds.delivery_id) FILTER (WHERE timezone('UTC', ds.ts) < h.hour_end
                                     AND timezone('UTC', ds.settled_at) < h.hour_end) AS settled,
       received - settled AS depth
FROM h LEFT JOIN ds ON ds.broker = h.broker AND ds.vhost = h.vhost AND ds.queue = h.queue
GROUP BY ALL
