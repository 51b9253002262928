-- Words with at least a thousandth of all word occurrences (exact counts).
WITH t AS (SELECT {{text(body)}} AS s FROM messages WHERE queue IS NOT NULL),
c AS (SELECT word, count(*) AS n FROM (SELECT unnest({{words(s)}}) AS word FROM t) GROUP BY word)
SELECT word, n AS n_est FROM c WHERE n >= 0.001 * (SELECT sum(n) FROM c)
