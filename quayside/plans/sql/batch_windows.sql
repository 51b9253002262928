-- Queued rows and bytes per one-second window of arrival time.
SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 1000000) AS window_start,
       make_timestamp(epoch_us(ts) - epoch_us(ts) % 1000000 + 1000000) AS window_end,
       broker, vhost, queue, count(*) AS messages, CAST(sum(octet_length(body)) AS BIGINT) AS body_bytes
FROM messages WHERE queue IS NOT NULL GROUP BY ALL
