-- One row per word with its 0-based position.
WITH t AS (SELECT delivery_id, {{words(s)}} AS w FROM (SELECT delivery_id, {{text(body)}} AS s FROM messages WHERE broker = 'mq1.north.example:5672' AND vhost = '/' AND queue = 'tracker-order.q5'))
SELECT delivery_id, CAST(i - 1 AS INTEGER) AS pos, w[i] AS word FROM (SELECT delivery_id, w, unnest(range(1, len(w) + 1)) AS i FROM t)
