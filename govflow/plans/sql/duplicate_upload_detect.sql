-- Objects uploaded more than once under the same bucket and name.
SELECT bucket, object_name, count(*) AS n_uploads, list_sort(list(feed_id)) AS feed_ids,
       min(received_at) AS first_received, max(received_at) AS last_received,
       min(byte_size) = max(byte_size) AS same_size
FROM feed_arrivals
GROUP BY bucket, object_name
HAVING count(*) >= 2
