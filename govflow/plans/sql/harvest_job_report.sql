-- Harvest runs per refresh mode and status.
SELECT j.refresh_mode, j.job_status_cd, count(*) AS n_jobs, max(j.last_run_date) AS last_run,
       coalesce(sum(n.n), 0) AS n_errors
FROM harvest_jobs j
LEFT JOIN (SELECT job_control_id, count(*) AS n FROM error_log GROUP BY job_control_id) n
  ON j.job_control_id = n.job_control_id
GROUP BY j.refresh_mode, j.job_status_cd
