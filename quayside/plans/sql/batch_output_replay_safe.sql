-- Queued rows and bytes per one-second batch and queue.
SELECT date_trunc('second', timezone('UTC', ts)) AS batch_start, broker, vhost, queue, count(*) AS messages,
       CAST(sum(octet_length(body)) AS BIGINT) AS body_bytes
FROM messages WHERE queue IS NOT NULL GROUP BY ALL
