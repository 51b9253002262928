-- Maximal runs of sequence numbers missing between a producer's least and greatest seq.
WITH s AS (SELECT DISTINCT producer, seq FROM messages WHERE producer IS NOT NULL AND seq IS NOT NULL),
n AS (SELECT producer, seq, lead(seq) OVER (PARTITION BY producer ORDER BY seq) AS nxt FROM s)
SELECT producer, seq + 1 AS gap_start, nxt - 1 AS gap_end, nxt - seq - 1 AS missing
FROM n WHERE nxt > seq + 1
