-- Word counts per one-second batch of the example exchange subscription.
WITH t AS (SELECT date_trunc('second', timezone('UTC', ts)) AS batch_start, {{text(body)}} AS s FROM messages
           WHERE queue IS NULL AND broker = 'mq1.north.example:5672' AND vhost = '/'
             AND exchange = 'shop.order.created' AND ts >= TIMESTAMPTZ '2025-06-04 00:00:00+00')
SELECT batch_start, word, count(*) AS n FROM (SELECT batch_start, unnest({{words(s)}}) AS word FROM t) GROUP BY ALL
