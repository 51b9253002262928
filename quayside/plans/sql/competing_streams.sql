-- Queues that two or more valid stream definitions read.
WITH s AS (SELECT * FROM ({{query(resolve_stream_options)}}) WHERE valid AND source_kind = 'queue')
SELECT broker, vhost, source_name AS queue, count(DISTINCT stream_id) AS streams,
       list_sort(list(DISTINCT stream_id)) AS stream_ids, list_sort(list(DISTINCT decoder)) AS decoders
FROM s GROUP BY ALL HAVING count(DISTINCT stream_id) > 1
