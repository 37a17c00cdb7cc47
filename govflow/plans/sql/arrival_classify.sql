-- Kind of every upload from its object name; first matching rule wins.
SELECT feed_id,
       regexp_extract(object_name, '[^/]*$') AS file_name,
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
FROM feed_arrivals
