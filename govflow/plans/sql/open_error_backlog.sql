-- Tables with open errors.
SELECT e.error_column.guid AS guid, count(*) AS n_open,
       list_sort(list_distinct(list(e.error_code))) AS codes,
       min(e.error_date) AS first_error, max(e.error_date) AS last_error,
       count(DISTINCT e.job_control_id) AS n_jobs,
       count(DISTINCT e.job_control_id) FILTER (WHERE j.job_control_id IS NULL) AS n_unknown_jobs
FROM error_log e
LEFT JOIN (SELECT DISTINCT job_control_id FROM harvest_jobs) j ON e.job_control_id = j.job_control_id
WHERE e.error_status_cd = 'E'
GROUP BY e.error_column.guid
