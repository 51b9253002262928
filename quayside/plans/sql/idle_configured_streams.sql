-- Valid definitions whose source has no landed row.
WITH s AS (SELECT * FROM ({{query(resolve_stream_options)}}) WHERE valid)
SELECT stream_id, broker, vhost, source_kind, source_name FROM s
WHERE NOT EXISTS (SELECT 1 FROM messages m WHERE m.broker = s.broker AND m.vhost = s.vhost AND
  ((s.source_kind = 'queue' AND m.queue = s.source_name) OR
   (s.source_kind = 'exchange' AND m.queue IS NULL AND m.exchange = s.source_name)))
