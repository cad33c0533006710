WITH stages AS (
    SELECT *, epoch_us(logged_at) - lag(epoch_us(logged_at)) OVER (PARTITION BY run_id ORDER BY logged_at, entry_id) AS us
    FROM etl_log
    QUALIFY kind = 'load' AND target_table IS NOT NULL AND us IS NOT NULL
),
months AS (
    SELECT target_table, date_trunc('month', logged_at) AS first_day, count(*) AS loads,
           coalesce(sum(rows_loaded), 0)::BIGINT AS total, sum(us) / 1e6 AS seconds,
           median(us) / 1e6 AS median_seconds, total / nullif(seconds, 0) AS rate
    FROM stages
    GROUP BY 1, 2
)
SELECT m.target_table, year(m.first_day)::INT AS year, month(m.first_day)::INT AS month_num, m.loads,
       m.total AS rows_loaded, m.seconds, m.median_seconds, m.rate AS rows_per_second,
       m.rate / p.rate AS vs_previous_month
FROM months m
LEFT JOIN months p ON p.target_table = m.target_table AND p.first_day = m.first_day - INTERVAL 1 MONTH AND p.rate > 0
