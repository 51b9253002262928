-- Acknowledgements stamped before their delivery, per consumer.
WITH d AS (SELECT DISTINCT delivery_id, ts FROM messages),
a AS (SELECT DISTINCT * FROM acks),
m AS (SELECT a.*, d.ts FROM a JOIN d USING (delivery_id))
SELECT consumer_tag, count(*) FILTER (WHERE acked_at < ts) AS skewed, count(*) AS matched,
       max((epoch_us(ts) - epoch_us(acked_at)) / 1e6) FILTER (WHERE acked_at < ts) AS worst_s
FROM m GROUP BY consumer_tag HAVING count(*) FILTER (WHERE acked_at < ts) > 0
