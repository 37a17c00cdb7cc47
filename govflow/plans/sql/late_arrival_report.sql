-- Uploads landed more than one day after upload, and how many later uploads landed before them.
WITH a AS (
  SELECT feed_id, received_at, landed_at,
         CASE
           WHEN (contains(object_name, 'backup/') OR contains(object_name, 'working/') OR contains(object_name, 'manual/')
                 OR contains(object_name, 'transfer/') OR contains(object_name, 'failed/'))
                AND (contains(object_name, 'data_classification') OR contains(lower(object_name), 'policy_term_treatments'))
             THEN 'EXCLUDED'
           WHEN contains(object_name, 'inbound/dgf/data_classification') THEN 'DC'
           WHEN contains(lower(object_name), 'policy_term_treatments') THEN 'PTT'
           WHEN contains(lower(object_name), 'target_bucket') THEN 'CONFIG'
           ELSE 'UNKNOWN'
         END AS kind
  FROM feed_arrivals)
SELECT l.feed_id, l.kind, l.received_at, l.landed_at,
       CAST(floor((epoch_us(l.landed_at) - epoch_us(l.received_at)) / 1000000.0) AS BIGINT) AS delay_seconds,
       (SELECT count(*) FROM a o WHERE o.received_at > l.received_at AND o.landed_at < l.landed_at) AS overtaken
FROM a l
WHERE epoch_us(l.landed_at) - epoch_us(l.received_at) > 86400000000
