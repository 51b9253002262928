-- Exchange-level rows for outbox rows with text.
SELECT outbox_id, broker, vhost, CAST(NULL AS VARCHAR) AS queue, exchange, '' AS routing_key, message_id,
       timezone('UTC', created_at) AS ts, encode(text) AS body
FROM outbox WHERE text IS NOT NULL
