-- Tokens split on every single U+0020, trailing empty pieces dropped.
SELECT delivery_id,
       CASE WHEN s <> '' AND rtrim(s, ' ') = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split(rtrim(s, ' '), ' ') END AS tokens
FROM (SELECT delivery_id, {{text(body)}} AS s FROM messages WHERE broker = 'mq1.north.example:5672' AND vhost = '/' AND queue = 'tracker-order.q5')
