WITH starts AS (
    SELECT * FROM etl_log WHERE kind = 'start'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at, entry_id) = 1
),
ends AS (
    SELECT * FROM etl_log WHERE kind = 'end'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, entry_id DESC) = 1
),
runs AS (
    SELECT run_id, s.job_name, s.logged_at AS start_time, e.logged_at AS end_time,
           (epoch_us(e.logged_at) - epoch_us(s.logged_at)) / 1e6 AS duration_seconds,
           coalesce(e.status, 'Running') AS status,
           coalesce(e.records_processed, 0) AS records_processed,
           coalesce(e.records_rejected, 0) AS records_rejected
    FROM starts s LEFT JOIN ends e USING (run_id)
)
SELECT *,
       if(records_processed + records_rejected > 0,
          100 * records_rejected::DOUBLE / (records_processed + records_rejected), NULL) AS reject_pct,
       (SELECT string_agg(notes, chr(10) ORDER BY logged_at, entry_id) FROM etl_log
        WHERE run_id = runs.run_id AND kind IN ('start', 'end') AND notes <> '') AS notes
FROM runs
