SELECT coalesce(sum(worth), 0) AS total_revenue,
       coalesce(sum(worth - worth % 1), 0)::BIGINT AS whole_dollar_revenue,
       count(DISTINCT transaction_id) AS total_transactions,
       (SELECT count(*) FROM recent_checkins) AS total_checkins
FROM recent_revenue
