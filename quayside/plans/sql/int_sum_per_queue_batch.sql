-- Good and bad integer bodies and the sum of good values per one-second batch.
WITH t AS (SELECT date_trunc('second', timezone('UTC', ts)) AS batch_start, {{text(body)}} AS s FROM messages WHERE broker = 'mq1.north.example:5672' AND vhost = 'billing' AND queue = 'notifier-report.q9'),
v AS (SELECT batch_start, CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS INTEGER) END AS value FROM t)
SELECT batch_start, count(value) AS good, count(*) - count(value) AS bad, CAST(sum(value) AS BIGINT) AS total
FROM v GROUP BY batch_start
