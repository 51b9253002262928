-- Message ids reused for different bodies within a broker and vhost.
SELECT broker, vhost, message_id, count(DISTINCT body) AS bodies, count(*) AS row_count,
       list_sort(list_distinct(list(exchange))) AS exchanges
FROM messages WHERE message_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT body) >= 2
