-- The first delivery of each producer's message; ready once all lower numbers have arrived.
WITH first AS (
  SELECT producer, seq, delivery_id, ts, body FROM messages WHERE producer IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY producer, seq ORDER BY ts, delivery_id) = 1),
ranked AS (
  SELECT *, row_number() OVER w AS position, max(ts) OVER w AS ready_at FROM first WINDOW w AS (PARTITION BY producer ORDER BY seq))
SELECT producer, seq, position, delivery_id, ts, ready_at, date_diff('microsecond', ts, ready_at) / 1e6 AS held_s, body FROM ranked
