-- The ten most frequent words of every queue.
WITH t AS (SELECT broker, vhost, queue, {{text(body)}} AS s FROM messages WHERE queue IS NOT NULL),
c AS (SELECT broker, vhost, queue, word, count(*) AS n
      FROM (SELECT broker, vhost, queue, unnest({{words(s)}}) AS word FROM t) GROUP BY ALL)
SELECT broker, vhost, queue, CAST(row_number() OVER (PARTITION BY broker, vhost, queue ORDER BY n DESC, word) AS INTEGER) AS rank,
       word, n FROM c QUALIFY rank <= 10
