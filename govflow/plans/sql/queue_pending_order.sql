-- Carried-over queue in delivery order, numbered per project.
WITH items AS (
  SELECT DISTINCT feed_id, source_file_name, source_file_received_time, delivery_module, delivery_project_id,
         split_file_name, split_time, split_file_location, last_delivery_attempt_time, delivery_reattempt,
         failed_desc, status,
         CASE WHEN contains(lower(split_file_name), 'policy_term_treatments') THEN 'PTT' ELSE 'DC' END AS kind
  FROM delivery_queue)
SELECT feed_id, delivery_project_id, split_file_name, kind,
       CAST(row_number() OVER (PARTITION BY delivery_project_id
                               ORDER BY CASE WHEN kind = 'PTT' THEN 0 ELSE 1 END, source_file_received_time,
                                        source_file_name, feed_id, delivery_project_id, split_file_name) AS INTEGER)
         AS delivery_seq
FROM items
