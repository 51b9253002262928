-- Deliveries with two or more distinct acks rows.
WITH a AS (SELECT DISTINCT * FROM acks)
SELECT delivery_id, count(*) AS acks, list_sort(list_distinct(list(outcome))) AS outcomes,
       timezone('UTC', min(acked_at)) AS first_at, timezone('UTC', max(acked_at)) AS last_at
FROM a GROUP BY delivery_id HAVING count(*) >= 2
