-- Open errors whose table was processed become 'P' on 2026-07-01 by gov_batch.
SELECT e.error_log_id,
       CASE WHEN e.error_status_cd = 'E' AND p.guid IS NOT NULL THEN 'P' ELSE e.error_status_cd END AS error_status_cd,
       CASE WHEN e.error_status_cd = 'E' AND p.guid IS NOT NULL THEN DATE '2026-07-01' ELSE e.last_update_dt END
         AS last_update_dt,
       CASE WHEN e.error_status_cd = 'E' AND p.guid IS NOT NULL THEN 'gov_batch' ELSE e.last_update_by END
         AS last_update_by
FROM error_log e
LEFT JOIN (SELECT DISTINCT table_guid AS guid FROM processed_messages) p ON e.error_column.guid = p.guid
