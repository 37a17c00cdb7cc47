-- Message and severity of each logged error.
SELECT e.error_log_id, e.error_code,
       replace(coalesce(c.error_message, ''), '{PolicyTerm}', coalesce(e.error_column.displayText, '')) AS error_message,
       CASE WHEN c.err_category_name IN ('Error', 'Critical', 'Warning') THEN c.err_category_name ELSE 'Info' END
         AS severity
FROM error_log e LEFT JOIN error_codes c ON e.error_code = c.error_code
