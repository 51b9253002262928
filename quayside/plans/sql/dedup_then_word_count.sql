-- Word count of the example queue after keeping the earliest delivery of each (exchange, message_id).
WITH q AS (SELECT * FROM messages WHERE broker = 'mq1.north.example:5672' AND vhost = '/' AND queue = 'tracker-order.q5'),
k AS (SELECT * FROM q WHERE message_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY exchange, message_id ORDER BY ts, delivery_id) = 1
      UNION ALL SELECT * FROM q WHERE message_id IS NULL),
t AS (SELECT {{text(body)}} AS s FROM k)
SELECT word, count(*) AS n FROM (SELECT unnest({{words(s)}}) AS word FROM t) GROUP BY word
