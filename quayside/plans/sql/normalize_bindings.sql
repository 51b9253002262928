-- Binding rows merged into maximal periods (overlapping or touching rows join).
WITH r AS (SELECT broker, vhost, exchange, queue, bound_at,
                  coalesce(unbound_at, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS until FROM bindings),
m AS (SELECT *, max(until) OVER (PARTITION BY broker, vhost, exchange, queue ORDER BY epoch_us(bound_at)
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM r),
g AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR bound_at > prev_end THEN 1 ELSE 0 END)
                OVER (PARTITION BY broker, vhost, exchange, queue ORDER BY epoch_us(bound_at)
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period FROM m)
SELECT broker, vhost, exchange, queue, timezone('UTC', min(bound_at)) AS bound_at,
       CASE WHEN max(until) = TIMESTAMPTZ '9999-12-31 00:00:00+00' THEN NULL
            ELSE timezone('UTC', max(until)) END AS unbound_at,
       count(*) AS row_count
FROM g GROUP BY broker, vhost, exchange, queue, period
