SELECT breakdown, label, count(*) AS items, sum(quantity)::BIGINT AS units, sum(worth) AS revenue,
       sum(price::DECIMAL(28, 2) * quantity) AS list_value
FROM (
    SELECT g.quantity, g.worth, g.price,
           unnest(['category', 'property', 'state', 'month', 'payment_method']) AS breakdown,
           unnest([category, property_id::VARCHAR, h.state, strftime(day, '%Y-%m'), payment_method]) AS label
    FROM gift_lines g JOIN calendar USING (day) JOIN hotel_property h ON h.id = g.property_id
)
GROUP BY ALL
