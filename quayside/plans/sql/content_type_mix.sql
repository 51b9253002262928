-- Rows and bytes per queue and content type as stored.
SELECT broker, vhost, queue, content_type, count(*) AS messages, CAST(sum(octet_length(body)) AS BIGINT) AS body_bytes
FROM messages GROUP BY ALL
