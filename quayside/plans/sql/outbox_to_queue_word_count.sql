-- Outbox text routed to the queues bound at publish time, words counted per queue.
WITH p AS (SELECT * FROM outbox WHERE text IS NOT NULL),
r AS (SELECT DISTINCT ON (p.outbox_id, b.queue) p.outbox_id, p.broker, p.vhost, b.queue, p.text
      FROM p JOIN bindings b ON b.broker = p.broker AND b.vhost = p.vhost AND b.exchange = p.exchange
       AND b.bound_at <= p.created_at AND (b.unbound_at IS NULL OR p.created_at < b.unbound_at))
SELECT broker, vhost, queue, word, count(*) AS n
FROM (SELECT broker, vhost, queue, unnest({{words(text)}}) AS word FROM r) GROUP BY ALL
