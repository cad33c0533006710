SELECT rank() OVER (ORDER BY description) AS product_key, description FROM transaction_line GROUP BY description
