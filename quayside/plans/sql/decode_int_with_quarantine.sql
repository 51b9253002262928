-- Integer decoding of the example integer queue with quarantine reasons.
WITH t AS (SELECT delivery_id, try(decode(body)) IS NOT NULL AS utf8, {{text(body)}} AS s FROM messages WHERE broker = 'mq1.north.example:5672' AND vhost = 'billing' AND queue = 'notifier-report.q9'),
v AS (SELECT delivery_id, CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS INTEGER) END AS value,
             CASE WHEN NOT utf8 THEN 'body is not valid UTF-8'
                  WHEN s = '' THEN 'empty body'
                  WHEN NOT regexp_full_match(s, '[+-]?[0-9]+') THEN 'not a decimal integer'
                  WHEN TRY_CAST(s AS INTEGER) IS NULL THEN 'outside the 32-bit range' END AS error FROM t)
SELECT delivery_id, value, error IS NOT NULL AS quarantined, error FROM v
