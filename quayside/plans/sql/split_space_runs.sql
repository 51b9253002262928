-- Tokens split on runs of U+0020.
SELECT delivery_id, {{words(s)}} AS tokens FROM (SELECT delivery_id, {{text(body)}} AS s FROM messages WHERE broker = 'mq1.north.example:5672' AND vhost = '/' AND queue = 'tracker-order.q5')
