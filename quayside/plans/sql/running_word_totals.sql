-- Running totals of each word over one-second batches.
WITH t AS (SELECT date_trunc('second', timezone('UTC', ts)) AS batch_start, {{text(body)}} AS s FROM messages WHERE broker = 'mq1.north.example:5672' AND vhost = '/' AND queue = 'tracker-order.q5'),
c AS (SELECT batch_start, word, count(*) AS n FROM (SELECT batch_start, unnest({{words(s)}}) AS word FROM t) GROUP BY ALL)
SELECT batch_start, word, CAST(sum(n) OVER (PARTITION BY word ORDER BY batch_start) AS BIGINT) AS total FROM c
