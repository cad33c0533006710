SELECT rank() OVER (ORDER BY id) AS gift_product_key, id AS product_id, coalesce(name, 'Unknown') AS name,
       price, category
FROM products
