-- Word counts per queue over copies routed at arrival.
WITH p AS (SELECT row_number() OVER () AS rid, * FROM messages WHERE queue IS NULL),
r AS (SELECT DISTINCT ON (p.rid, b.queue) p.rid, p.broker, p.vhost, b.queue, p.body
      FROM p JOIN bindings b ON b.broker = p.broker AND b.vhost = p.vhost AND b.exchange = p.exchange
       AND b.bound_at <= p.ts AND (b.unbound_at IS NULL OR p.ts < b.unbound_at)),
t AS (SELECT broker, vhost, queue, {{text(body)}} AS s FROM r)
SELECT broker, vhost, queue, word, count(*) AS n
FROM (SELECT broker, vhost, queue, unnest({{words(s)}}) AS word FROM t) GROUP BY ALL
