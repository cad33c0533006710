SELECT c.id, first_name, last_name, sum(amount) AS total_spent
FROM transact JOIN hotel_customer c ON c.id = customer_id
GROUP BY ALL
ORDER BY total_spent DESC, c.id
