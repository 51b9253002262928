-- Text of the example queue, read by host and port.
SELECT delivery_id, timezone('UTC', ts) AS ts, {{text(body)}} AS value FROM messages WHERE broker = 'mq1.north.example:5672' AND vhost = '/' AND queue = 'tracker-order.q5'
