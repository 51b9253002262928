-- Text rows of every valid configured stream, tagged with its id.
WITH s AS (SELECT * FROM ({{query(resolve_stream_options)}}) WHERE valid)
SELECT s.stream_id, m.delivery_id, timezone('UTC', m.ts) AS ts, {{text(m.body)}} AS value
FROM messages m JOIN s ON m.broker = s.broker AND m.vhost = s.vhost AND
  ((s.source_kind = 'queue' AND m.queue = s.source_name) OR
   (s.source_kind = 'exchange' AND m.queue IS NULL AND m.exchange = s.source_name
    AND m.ts >= TIMESTAMPTZ '2025-06-04 00:00:00+00'))
