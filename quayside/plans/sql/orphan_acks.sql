-- Acknowledgements of delivery ids that never landed, per consumer.
SELECT consumer_tag, count(DISTINCT delivery_id) AS orphans,
       timezone('UTC', min(acked_at)) AS first_at, timezone('UTC', max(acked_at)) AS last_at
FROM acks a WHERE NOT EXISTS (SELECT 1 FROM messages m WHERE m.delivery_id = a.delivery_id)
GROUP BY consumer_tag
