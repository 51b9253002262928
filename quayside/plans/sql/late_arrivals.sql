-- Rows arriving more than an hour after publishing, per exchange and UTC day.
WITH d AS (SELECT DISTINCT delivery_id, broker, vhost, exchange, published_at, ts FROM messages
           WHERE published_at IS NOT NULL)
SELECT broker, vhost, exchange, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS late,
       max((epoch_us(ts) - epoch_us(published_at)) / 1e6) AS max_delay_s
FROM d WHERE epoch_us(ts) - epoch_us(published_at) > 3600000000
GROUP BY ALL
