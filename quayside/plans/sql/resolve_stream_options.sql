-- Every stream definition resolved by the option precedence rules.
WITH o AS (
  SELECT stream_id, decoder, options,
         list_filter(options, lambda p: p.key = 'spark.rabbitmq.broker.uri')[-1].value AS uri,
         list_filter(options, lambda p: p.key = 'spark.rabbitmq.broker.host')[-1].value AS host,
         list_filter(options, lambda p: p.key = 'spark.rabbitmq.broker.port')[-1].value AS port,
         list_filter(options, lambda p: p.key = 'spark.rabbitmq.virtualhost')[-1].value AS vh,
         list_filter(options, lambda p: p.key = 'spark.rabbitmq.queue.name')[-1].value AS q,
         list_filter(options, lambda p: p.key = 'spark.rabbitmq.exchange.name')[-1].value AS x,
         list_filter(options, lambda p: p.key = 'spark.rabbitmq.prefetch.count')[-1].value AS pf
  FROM stream_configs),
u AS (
  SELECT *, regexp_full_match(coalesce(uri, ''), '(amqps?)://(?:([^@/?#]*)@)?(\[[^\]]*\]|[^:/?#]*)(?::([0-9]*))?(/[^?#]*)?([?#].*)?') AS um,
         regexp_extract(uri, '^(amqps?)://(?:([^@/?#]*)@)?(\[[^\]]*\]|[^:/?#]*)(?::([0-9]*))?(/[^?#]*)?', 1) AS scheme,
         regexp_extract(uri, '^(amqps?)://(?:([^@/?#]*)@)?(\[[^\]]*\]|[^:/?#]*)(?::([0-9]*))?(/[^?#]*)?', 3) AS uhost,
         regexp_extract(uri, '^(amqps?)://(?:([^@/?#]*)@)?(\[[^\]]*\]|[^:/?#]*)(?::([0-9]*))?(/[^?#]*)?', 4) AS uport,
         regexp_extract(uri, '^(amqps?)://(?:([^@/?#]*)@)?(\[[^\]]*\]|[^:/?#]*)(?::([0-9]*))?(/[^?#]*)?', 5) AS upath
  FROM o),
r AS (
  SELECT *,
    CASE WHEN uri IS NOT NULL THEN
           CASE WHEN um THEN (CASE WHEN uhost = '' THEN 'localhost' ELSE uhost END) || ':' ||
             CAST(CASE WHEN uport = '' THEN (CASE WHEN scheme = 'amqps' THEN 5671 ELSE 5672 END)
                       ELSE TRY_CAST(uport AS INTEGER) END AS VARCHAR) END
         WHEN port IS NULL THEN coalesce(host, 'localhost') || ':5672'
         WHEN regexp_full_match(port, '[+-]?[0-9]+') AND TRY_CAST(port AS INTEGER) IS NOT NULL
           THEN coalesce(host, 'localhost') || ':' || CAST(TRY_CAST(port AS INTEGER) AS VARCHAR) END AS broker_r,
    CASE WHEN uri IS NOT NULL THEN
           CASE WHEN um THEN (CASE WHEN regexp_replace(upath, '^/', '') = '' THEN '/'
                                   ELSE url_decode(regexp_replace(upath, '^/', '')) END) END
         ELSE coalesce(vh, '/') END AS vhost_r,
    CASE WHEN q IS NOT NULL AND q <> '' THEN 'queue' WHEN x IS NOT NULL AND x <> '' THEN 'exchange' END AS kind_r,
    CASE WHEN regexp_full_match(pf, '[+-]?[0-9]+') THEN TRY_CAST(pf AS INTEGER) END AS pf_v
  FROM u)
SELECT stream_id,
       (kind_r IS NOT NULL AND broker_r IS NOT NULL AND vhost_r IS NOT NULL) AS valid,
       CASE WHEN kind_r IS NOT NULL AND broker_r IS NOT NULL AND vhost_r IS NOT NULL THEN broker_r END AS broker,
       CASE WHEN kind_r IS NOT NULL AND broker_r IS NOT NULL AND vhost_r IS NOT NULL THEN vhost_r END AS vhost,
       CASE WHEN kind_r IS NOT NULL AND broker_r IS NOT NULL AND vhost_r IS NOT NULL THEN kind_r END AS source_kind,
       CASE WHEN kind_r IS NOT NULL AND broker_r IS NOT NULL AND vhost_r IS NOT NULL
            THEN (CASE WHEN kind_r = 'queue' THEN q ELSE x END) END AS source_name,
       CASE WHEN pf_v > 0 THEN pf_v END AS prefetch,
       (pf IS NOT NULL AND pf_v IS NULL) AS prefetch_warning,
       CASE WHEN uri IS NOT NULL THEN CAST([] AS VARCHAR[])
            ELSE list_sort(list_distinct(list_transform(list_filter(options, lambda p: p.key NOT IN (
              'spark.rabbitmq.broker.uri', 'spark.rabbitmq.broker.host', 'spark.rabbitmq.broker.port',
              'spark.rabbitmq.user', 'spark.rabbitmq.password', 'spark.rabbitmq.virtualhost',
              'spark.rabbitmq.queue.name', 'spark.rabbitmq.exchange.name', 'spark.rabbitmq.prefetch.count')),
              lambda p: p.key))) END AS unknown_keys,
       coalesce(decoder, 'text') AS decoder
FROM r
