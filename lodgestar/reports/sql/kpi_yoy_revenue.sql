SELECT 2025 AS current_year, *, curr_year_rev - prev_year_rev AS revenue_change,
       if(prev_year_rev > 0, 100 * revenue_change::DOUBLE / prev_year_rev, 0) AS yoy_pct
FROM (
    SELECT coalesce(sum(worth) FILTER (year(day) = 2025), 0) AS curr_year_rev,
           coalesce(sum(worth) FILTER (year(day) = 2024), 0) AS prev_year_rev
    FROM recent_revenue
)
