SELECT h.name AS property_name, year(transaction_date)::INT AS yr, month(transaction_date)::INT AS mo,
       sum(amount) AS total_revenue
FROM transact JOIN hotel_property h ON h.id = hotel_id
WHERE payment_method IN ('American', 'Discover')
GROUP BY ALL
ORDER BY yr, mo, total_revenue DESC, property_name
