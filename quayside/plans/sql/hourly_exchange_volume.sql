-- Rows, bytes and queued rows per exchange and hour.
SELECT broker, vhost, exchange, date_trunc('hour', timezone('UTC', ts)) AS hour, count(*) AS messages,
       CAST(sum(octet_length(body)) AS BIGINT) AS body_bytes, count(queue) AS queued
FROM messages GROUP BY ALL
