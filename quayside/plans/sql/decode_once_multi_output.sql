-- Per one-second batch: rows, bytes, words and distinct words.
WITH t AS (SELECT date_trunc('second', timezone('UTC', ts)) AS batch_start, octet_length(body) AS size,
                  {{text(body)}} AS s FROM messages WHERE broker = 'mq1.north.example:5672' AND vhost = '/' AND queue = 'tracker-order.q5'),
w AS (SELECT batch_start, size, {{words(s)}} AS ws FROM t),
d AS (SELECT batch_start, count(DISTINCT word) AS distinct_words FROM (SELECT batch_start, unnest(ws) AS word FROM w) GROUP BY ALL)
SELECT batch_start, count(*) AS messages, CAST(sum(size) AS BIGINT) AS body_bytes, CAST(sum(len(ws)) AS BIGINT) AS words,
       coalesce(any_value(d.distinct_words), 0) AS distinct_words
FROM w LEFT JOIN d USING (batch_start) GROUP BY batch_start
