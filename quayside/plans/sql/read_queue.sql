-- Rows of the example text queue, body unchanged.
SELECT delivery_id, seq, timezone('UTC', ts) AS ts, body AS value FROM messages WHERE broker = 'mq1.north.example:5672' AND vhost = '/' AND queue = 'tracker-order.q5'
