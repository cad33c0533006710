SELECT description, sum(amount_per::DECIMAL(28, 2) * quantity)::DOUBLE AS total_revenue
FROM transaction_line
GROUP BY ALL
ORDER BY total_revenue DESC, description
