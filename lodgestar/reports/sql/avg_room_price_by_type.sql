SELECT room.description AS room_type, avg(room.price)::DOUBLE AS average_price
FROM (SELECT unnest(rooms) AS room FROM hotel_property)
WHERE room.description IS NOT NULL
GROUP BY ALL
ORDER BY average_price DESC NULLS LAST, room_type
