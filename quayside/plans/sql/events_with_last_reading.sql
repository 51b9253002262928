-- Each device message beside the last reading that its device had sent by then.
WITH m AS (
  SELECT DISTINCT delivery_id, exchange, ts, CASE WHEN encode({{text(body)}}) = body AND json_valid({{text(body)}}) THEN {{text(body)}}::JSON END AS doc
  FROM messages WHERE queue IS NULL),
d AS (
  SELECT delivery_id, exchange, ts, doc ->> '$.device' AS device,
         CASE WHEN json_type(doc, '$.reading') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (doc ->> '$.reading')::DOUBLE END AS reading
  FROM m WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.device') = 'VARCHAR'),
r AS (SELECT * FROM d WHERE exchange = 'telemetry.device.reading' AND isfinite(reading)),
e AS (SELECT * FROM d WHERE exchange <> 'telemetry.device.reading')
SELECT e.delivery_id, e.exchange, e.device, e.ts, r.reading, r.ts AS reading_ts, date_diff('microsecond', r.ts, e.ts) / 1e6 AS age_s
FROM e LEFT JOIN r ON r.device = e.device AND r.ts <= e.ts
QUALIFY row_number() OVER (PARTITION BY e.delivery_id ORDER BY r.ts DESC NULLS LAST, r.delivery_id DESC) = 1
