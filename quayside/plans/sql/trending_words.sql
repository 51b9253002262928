-- The ten words of each exchange and hour that rise most against the 24 hours before.
WITH m AS (
  SELECT DISTINCT delivery_id, broker, vhost, exchange, date_trunc('hour', ts) AS hour, {{text(body)}} AS value
  FROM messages WHERE queue IS NULL),
f AS (SELECT broker, vhost, exchange, min(hour) AS first_hour FROM m GROUP BY ALL),
w AS (SELECT DISTINCT delivery_id, broker, vhost, exchange, hour, unnest({{words(value)}}) AS word FROM m),
c AS (SELECT broker, vhost, exchange, hour, word, count(*) AS n FROM w GROUP BY ALL),
b AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY broker, vhost, exchange, word ORDER BY hour
    RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0)::BIGINT AS before FROM c),
s AS (SELECT b.*, 24 * (n + 1) / (before + 24) AS score FROM b JOIN f USING (broker, vhost, exchange) WHERE hour >= first_hour + INTERVAL 24 HOURS)
SELECT broker, vhost, exchange, hour, row_number() OVER (PARTITION BY broker, vhost, exchange, hour ORDER BY score DESC, word) AS rank,
       word, n, before, score
FROM s QUALIFY rank <= 10
