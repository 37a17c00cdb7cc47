-- Size and age of the pending backlog per kind and project, as of 2026-07-01.
WITH items AS (
  SELECT DISTINCT feed_id, source_file_name, source_file_received_time, delivery_module, delivery_project_id,
         split_file_name, split_time, split_file_location, last_delivery_attempt_time, delivery_reattempt,
         failed_desc, status,
         CASE WHEN contains(lower(split_file_name), 'policy_term_treatments') THEN 'PTT' ELSE 'DC' END AS kind
  FROM delivery_queue)
SELECT kind, delivery_project_id, count(*) AS n_items,
       count(*) FILTER (WHERE delivery_reattempt = 'YES') AS n_retried,
       min(source_file_received_time) AS oldest_received,
       CAST(floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(min(source_file_received_time)))
                  / 3600000000.0) AS BIGINT) AS age_hours,
       max(last_delivery_attempt_time) AS last_attempt
FROM items
GROUP BY kind, delivery_project_id
