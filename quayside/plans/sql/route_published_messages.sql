-- Routed copies with the receiving queue, body unchanged.
WITH p AS (SELECT row_number() OVER () AS rid, * FROM messages WHERE queue IS NULL)
SELECT DISTINCT ON (p.rid, b.queue) p.delivery_id, p.broker, p.vhost, b.queue, p.exchange, p.message_id,
       timezone('UTC', p.ts) AS ts, p.body
FROM p JOIN bindings b ON b.broker = p.broker AND b.vhost = p.vhost AND b.exchange = p.exchange
 AND b.bound_at <= p.ts AND (b.unbound_at IS NULL OR p.ts < b.unbound_at)
