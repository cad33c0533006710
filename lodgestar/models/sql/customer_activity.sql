SELECT customer_id, count(*) AS bills, sum(amount) AS total_spent,
       (SELECT max(transaction_date)::DATE FROM transact) - max(transaction_date)::DATE AS recency_days
FROM transact JOIN customer_keys USING (customer_id)
GROUP BY customer_id
