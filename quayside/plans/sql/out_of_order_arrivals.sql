-- First deliveries that arrived after a later-numbered message of the same producer.
WITH r AS (SELECT DISTINCT delivery_id, producer, seq, ts FROM messages
           WHERE producer IS NOT NULL AND NOT redelivered),
f AS (SELECT producer, seq, max(seq) OVER (PARTITION BY producer ORDER BY epoch_us(ts)
                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max FROM r)
SELECT producer, count(*) AS row_count, count(*) FILTER (WHERE before_max > seq) AS out_of_order
FROM f GROUP BY producer
