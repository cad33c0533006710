SELECT rule_name, count(*) AS results, count(*) FILTER (result = 'WARN') AS warnings,
       if(sum(checked) > 0, 100 * sum(passed)::DOUBLE / sum(checked), NULL) AS overall_pass_pct,
       last(run_id ORDER BY logged_at, entry_id) AS latest_run_id,
       last(result ORDER BY logged_at, entry_id) AS latest_status,
       last(run_id ORDER BY rate DESC, logged_at, entry_id) FILTER (rate IS NOT NULL) AS worst_run_id,
       min(rate) AS worst_pass_pct
FROM (
    SELECT *, coalesce(records_checked, 0) AS checked, coalesce(records_passed, 0) AS passed,
           if(coalesce(records_failed, 0) = 0, 'PASS', 'WARN') AS result,
           if(checked > 0, 100 * passed::DOUBLE / checked, NULL) AS rate
    FROM etl_log WHERE kind = 'validation' AND rule_name IS NOT NULL
)
GROUP BY rule_name
