-- Word counts per one-second batch of the example text queue.
WITH t AS (SELECT date_trunc('second', timezone('UTC', ts)) AS batch_start, {{text(body)}} AS s FROM messages WHERE broker = 'mq1.north.example:5672' AND vhost = '/' AND queue = 'tracker-order.q5')
SELECT batch_start, word, count(*) AS n FROM (SELECT batch_start, unnest({{words(s)}}) AS word FROM t) GROUP BY ALL
