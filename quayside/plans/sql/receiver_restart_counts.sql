-- Lines, restarts, failures and decode errors per stream and UTC day.
WITH l AS (SELECT DISTINCT ON (log_id) * FROM receiver_log)
SELECT stream_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS lines,
       count(*) FILTER (WHERE event = 'restart') AS restarts,
       count(*) FILTER (WHERE event IN ('consumer_cancelled', 'channel_shutdown', 'connect_failed')) AS failures,
       count(*) FILTER (WHERE event = 'decode_error') AS decode_errors
FROM l GROUP BY ALL
