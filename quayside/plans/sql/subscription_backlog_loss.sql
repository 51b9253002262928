-- Exchange copies published while an exchange-subscription stream's receiver was down.
WITH l AS (SELECT DISTINCT ON (log_id) * FROM receiver_log),
s AS (SELECT stream_id, ts, event IN ('started', 'received') AS up FROM l
      WHERE stream_id IS NOT NULL AND event IN ('stopped', 'restart', 'consumer_cancelled', 'channel_shutdown',
                                                'connect_failed', 'started', 'received')),
d AS (SELECT stream_id, ts,
             (SELECT min(u.ts) FROM s u WHERE u.stream_id = s.stream_id AND u.up AND u.ts > s.ts) AS up_at
      FROM s WHERE NOT up),
p AS (SELECT stream_id, up_at, min(ts) AS down_at FROM d GROUP BY stream_id, up_at),
subs AS (SELECT stream_id, broker, vhost, source_name AS exchange
         FROM ({{query(resolve_stream_options)}}) WHERE valid AND source_kind = 'exchange')
SELECT subs.stream_id, subs.broker, subs.vhost, subs.exchange, count(DISTINCT p.down_at) AS downtimes,
       count(*) AS lost, timezone('UTC', min(m.ts)) AS first_lost_ts, timezone('UTC', max(m.ts)) AS last_lost_ts
FROM p JOIN subs USING (stream_id)
JOIN messages m ON m.queue IS NULL AND m.broker = subs.broker AND m.vhost = subs.vhost AND m.exchange = subs.exchange
 AND m.ts >= p.down_at AND (p.up_at IS NULL OR m.ts < p.up_at)
GROUP BY subs.stream_id, subs.broker, subs.vhost, subs.exchange
