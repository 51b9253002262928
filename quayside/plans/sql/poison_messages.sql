-- Messages delivered at least three times on one queue.
WITH d AS (SELECT DISTINCT delivery_id, broker, vhost, queue, message_id, ts FROM messages
           WHERE queue IS NOT NULL AND message_id IS NOT NULL)
SELECT broker, vhost, queue, message_id, count(*) AS deliveries,
       timezone('UTC', min(ts)) AS first_ts, timezone('UTC', max(ts)) AS last_ts
FROM d GROUP BY ALL HAVING count(*) >= 3
