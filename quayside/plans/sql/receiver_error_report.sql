-- Lines per event and upper-cased level.
WITH l AS (SELECT DISTINCT ON (log_id) * FROM receiver_log)
SELECT event, upper(level) AS level, count(*) AS lines, count(DISTINCT stream_id) AS streams,
       timezone('UTC', min(ts)) AS first_ts, timezone('UTC', max(ts)) AS last_ts
FROM l GROUP BY ALL
