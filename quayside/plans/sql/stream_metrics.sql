-- Intake per queue (or subscription) and exchange.
SELECT broker, vhost, queue, exchange, count(*) AS messages, CAST(sum(octet_length(body)) AS BIGINT) AS body_bytes,
       count(*) FILTER (WHERE redelivered) AS redelivered,
       count(*) FILTER (WHERE try(decode(body)) IS NULL) AS invalid_text,
       timezone('UTC', min(ts)) AS first_ts, timezone('UTC', max(ts)) AS last_ts
FROM messages GROUP BY ALL
