SELECT *
FROM (
    SELECT run_id, first(job_name ORDER BY logged_at, entry_id) FILTER (kind = 'start') AS job_name,
           coalesce(last(status ORDER BY logged_at, entry_id) FILTER (kind = 'end'), 'Running') AS run_status
    FROM etl_log GROUP BY run_id HAVING bool_or(kind = 'start')
)
LEFT JOIN (
    SELECT run_id, entry_id AS result_id, logged_at AS executed_at, rule_name,
           coalesce(records_checked, 0) AS records_checked, coalesce(records_passed, 0) AS records_passed,
           coalesce(records_failed, 0) AS records_failed,
           if(coalesce(records_failed, 0) = 0, 'PASS', 'WARN') AS result_status
    FROM etl_log WHERE kind = 'validation'
) USING (run_id)
ORDER BY run_id, result_id
