-- Exchange-level rows with no binding in force at arrival, per exchange.
SELECT broker, vhost, exchange, count(*) AS messages,
       timezone('UTC', min(ts)) AS first_ts, timezone('UTC', max(ts)) AS last_ts
FROM messages p
WHERE queue IS NULL AND NOT EXISTS (
  SELECT 1 FROM bindings b WHERE b.broker = p.broker AND b.vhost = p.vhost AND b.exchange = p.exchange
    AND b.bound_at <= p.ts AND (b.unbound_at IS NULL OR p.ts < b.unbound_at))
GROUP BY ALL
