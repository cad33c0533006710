SELECT hotel_id, h.name AS property_name, year(transaction_date)::INT AS year,
       month(transaction_date)::INT AS month, sum(amount)::DOUBLE AS total_revenue
FROM transact JOIN hotel_property h ON h.id = hotel_id
WHERE payment_method IN ('American', 'Discover')
GROUP BY ALL
ORDER BY year, month, total_revenue DESC, hotel_id
