SELECT rank() OVER (ORDER BY id) AS shop_key, id AS shop_id, coalesce(name, 'Unknown') AS name,
       coalesce(city, '') AS city, coalesce(state, '') AS state, coalesce(zip, '') AS zip,
       located_at, date_opened
FROM shops
