SELECT payment_method, count(*) AS transaction_count, sum(amount) AS total_revenue,
       avg(amount)::DOUBLE AS avg_transaction_amount
FROM transact
GROUP BY ALL
ORDER BY transaction_count DESC, payment_method
