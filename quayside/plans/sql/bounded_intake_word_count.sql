-- Word occurrences over the example text queue.
WITH t AS (SELECT {{text(body)}} AS s FROM messages WHERE broker = 'mq1.north.example:5672' AND vhost = '/' AND queue = 'tracker-order.q5')
SELECT word, count(*) AS n FROM (SELECT unnest({{words(s)}}) AS word FROM t) GROUP BY word
