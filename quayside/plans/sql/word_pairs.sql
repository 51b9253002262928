-- Every word occurrence paired with a weight of one.
WITH t AS (SELECT {{text(body)}} AS s FROM messages WHERE broker = 'mq1.north.example:5672' AND vhost = '/' AND queue = 'tracker-order.q5')
SELECT unnest({{words(s)}}) AS word, CAST(1 AS INTEGER) AS n FROM t
