-- Destination of each queued split from the registry (duplicates collapsed, latest entry per project).
WITH reg AS (
  SELECT project_name, arg_max(module_name, (entry_dt, filename)) AS module_name,
         arg_max(delivery_path, (entry_dt, filename)) AS delivery_path
  FROM (SELECT DISTINCT * FROM targets) GROUP BY project_name),
items AS (
  SELECT DISTINCT feed_id, source_file_name, source_file_received_time, delivery_module, delivery_project_id,
         split_file_name, split_time, split_file_location, last_delivery_attempt_time, delivery_reattempt,
         failed_desc, status
  FROM delivery_queue)
SELECT i.feed_id, i.delivery_project_id, i.split_file_name,
       CASE WHEN contains(lower(i.split_file_name), 'policy_term_treatments') THEN 'PTT' ELSE 'DC' END AS kind,
       r.project_name IS NOT NULL AS registered,
       CASE WHEN r.project_name IS NULL THEN NULL
            WHEN contains(lower(i.split_file_name), 'policy_term_treatments')
              THEN regexp_replace(r.delivery_path, '/+$', '') || '/Policy_Term_Treatments.csv'
            ELSE regexp_replace(r.delivery_path, '/+$', '') || '/' || r.module_name || '_DATA_CLASSIFICATION.csv'
       END AS destination,
       CASE WHEN r.project_name IS NOT NULL AND contains(r.delivery_path, 'gs://')
            THEN regexp_extract(r.delivery_path, 'gs://([^/]*)', 1) END AS dest_bucket
FROM items i LEFT JOIN reg r ON i.delivery_project_id = r.project_name
