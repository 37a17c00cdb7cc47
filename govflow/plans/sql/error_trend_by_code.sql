-- Errors per day and code with severity and open count.
SELECT e.error_date, e.error_code,
       any_value(CASE WHEN c.err_category_name IN ('Error', 'Critical', 'Warning') THEN c.err_category_name
                      ELSE 'Info' END) AS severity,
       count(*) AS n_errors,
       count(*) FILTER (WHERE e.error_status_cd = 'E') AS n_open,
       count(DISTINCT e.error_column.guid) AS n_tables
FROM error_log e LEFT JOIN error_codes c ON e.error_code = c.error_code
GROUP BY e.error_date, e.error_code
