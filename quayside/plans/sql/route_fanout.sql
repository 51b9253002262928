-- One copy per exchange-level row and distinct bound queue, binding times ignored.
WITH t AS (SELECT DISTINCT broker, vhost, exchange, queue FROM bindings)
SELECT m.delivery_id, m.broker, m.vhost, m.exchange, t.queue
FROM messages m JOIN t ON t.broker = m.broker AND t.vhost = m.vhost AND t.exchange = m.exchange
WHERE m.queue IS NULL
