-- Log lines with URI passwords and option values masked.
WITH l AS (SELECT DISTINCT ON (log_id) * FROM receiver_log)
SELECT log_id, timezone('UTC', ts) AS ts, stream_id, level, event,
       regexp_replace(regexp_replace(message, '(amqps?://[^\s:@/?#]*:)[^\s@/?#]*@', '\1***@', 'g'),
                      '(spark\.rabbitmq\.[^\s=]+=)\S*', '\1***', 'g') AS message
FROM l
