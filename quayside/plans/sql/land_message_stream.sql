-- Landing keeps every row unchanged.
SELECT delivery_id, broker, vhost, queue, exchange, routing_key, message_id, producer, seq,
       timezone('UTC', published_at) AS published_at, timezone('UTC', ts) AS ts, redelivered, content_type,
       headers, body
FROM messages
