-- Per word, its count in the latest batch containing it.
WITH t AS (SELECT date_trunc('second', timezone('UTC', ts)) AS batch_start, {{text(body)}} AS s FROM messages WHERE broker = 'mq1.north.example:5672' AND vhost = '/' AND queue = 'tracker-order.q5'),
c AS (SELECT batch_start, word, count(*) AS n FROM (SELECT batch_start, unnest({{words(s)}}) AS word FROM t) GROUP BY ALL)
SELECT word, max(batch_start) AS batch_start, arg_max(n, batch_start) AS n FROM c GROUP BY word
