SELECT category, payment_status, sum(quantity)::BIGINT AS units, sum(worth) AS revenue,
       sum(price::DECIMAL(28, 2) * quantity) AS list_value,
       if(list_value > 0, 100 * revenue::DOUBLE / list_value, NULL) AS pct_of_list
FROM recent_gifts
GROUP BY 1, 2
