-- The rows of the star schema in terms of the source tables, shared by all specifications.
WITH calendar AS (
    SELECT day::DATE AS day FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) t(day)
),
shops AS (
    SELECT * FROM gift_shops WHERE id IS NOT NULL QUALIFY doc_id = max(doc_id) OVER (PARTITION BY id)
),
products AS (
    -- Going through text starts the rounding from a double's shortest decimal form.
    SELECT id, name, coalesce(category, 'Uncategorized') AS category,
           coalesce(try_cast(price::VARCHAR AS DECIMAL(10, 2)), 0)::DECIMAL(10, 2) AS price
    FROM gift_products WHERE id IS NOT NULL QUALIFY doc_id = max(doc_id) OVER (PARTITION BY id)
),
named_products AS (
    SELECT * FROM products QUALIFY id = max(id) OVER (PARTITION BY coalesce(name, ''))
),
amenity_entries AS (
    SELECT id AS property_id, generate_subscripts(amenities, 1) AS entry_no, unnest(amenities) AS entry
    FROM hotel_property
),
hotel_amenities AS (
    SELECT DISTINCT property_id, entry.amenity_id AS amenity_id
    FROM amenity_entries WHERE entry.amenity_id IS NOT NULL
),
property_keys AS (SELECT id AS property_id, rank() OVER (ORDER BY id) AS property_key FROM hotel_property),
customer_keys AS (SELECT id AS customer_id, rank() OVER (ORDER BY id) AS customer_key FROM hotel_customer),
revenue_lines AS (
    SELECT l.id AS line_id, l.transaction_id, l.description, l.amount_per, l.quantity,
           l.amount_per::DECIMAL(28, 2) * l.quantity AS worth,
           t.hotel_id AS property_id, h.name AS property_name, t.customer_id, t.payment_method,
           t.transaction_date, t.transaction_date::DATE AS day
    FROM transaction_line l
    JOIN transact t ON t.id = l.transaction_id
    JOIN hotel_property h ON h.id = t.hotel_id
    JOIN hotel_customer c ON c.id = t.customer_id
),
checkins AS (
    SELECT e.*, h.name AS property_name, h.city, h.state, e.event_date AS day,
           if(isodow(e.event_date) >= 6, 'Weekend', 'Weekday') AS day_type
    FROM hotel_event e
    JOIN hotel_property h ON h.id = e.property_id
    JOIN hotel_customer c ON c.id = e.customer_id
    WHERE e.event_code = 'checkin'
),
paychecks AS (
    SELECT p.*, p.pay_date AS day, p.gross_pay::DECIMAL(20, 0) * 0.01 AS dollars
    FROM payroll p
    JOIN hotel_property h ON h.id = p.property_id
    JOIN employee e ON e.id = p.employee_id
),
receipts AS (
    SELECT g.*, s.located_at AS property_id, h.name AS property_name, g.sold_at::DATE AS day,
           coalesce(try_cast(g.total::VARCHAR AS DECIMAL(38, 2)), 0) AS rounded_total,
           CASE WHEN g.sold_at IS NULL THEN 'no_timestamp'
                WHEN s.id IS NULL THEN 'unknown_shop'
                WHEN h.id IS NULL THEN 'no_property' END AS fault
    FROM gift_transactions g
    LEFT JOIN shops s ON s.id = g.store_id
    LEFT JOIN hotel_property h ON h.id = s.located_at
),
receipt_items AS (
    SELECT i.*, p.id AS product_id, p.category, p.price
    FROM (
        SELECT *, generate_subscripts(line_items, 1) AS item_no, unnest(line_items) AS item
        FROM receipts WHERE fault IS NULL
    ) i
    LEFT JOIN named_products p ON coalesce(p.name, '') = coalesce(i.item.description, '')
),
gift_lines AS (
    SELECT *, sale_amount::DECIMAL(28, 2) * quantity AS worth
    FROM (
        SELECT *,
               coalesce(try_cast(item.amount_per::VARCHAR AS DECIMAL(10, 2)), 0)::DECIMAL(10, 2) AS sale_amount,
               coalesce(item.quantity, 1) AS quantity,
               coalesce(payment.method, 'Unknown') AS payment_method,
               coalesce(payment.status, 'Unknown') AS payment_status
        FROM receipt_items WHERE product_id IS NOT NULL
    )
),
gift_rejects AS (
    SELECT doc_id, store_id, fault AS reason, NULL::INT AS item_no, NULL::VARCHAR AS description,
           coalesce(len(line_items), 0)::INT AS items_lost
    FROM receipts WHERE fault IS NOT NULL
    UNION ALL
    SELECT doc_id, store_id, 'unknown_product', item_no::INT, item.description, 1
    FROM receipt_items WHERE product_id IS NULL
),
fact_rows AS (
    SELECT 'fact_revenue' AS fact_table, transaction_date AS source_time FROM revenue_lines
    UNION ALL SELECT 'fact_checkin', day FROM checkins
    UNION ALL SELECT 'fact_gift_shop_sales', sold_at FROM gift_lines
    UNION ALL SELECT 'fact_payroll', day FROM paychecks
    UNION ALL SELECT 'fact_property_amenity', NULL FROM hotel_amenities
),
-- The facts of the three business years.
recent_revenue AS (SELECT * FROM revenue_lines WHERE year(day) BETWEEN 2023 AND 2025),
recent_checkins AS (SELECT * FROM checkins WHERE year(day) BETWEEN 2023 AND 2025),
recent_paychecks AS (SELECT * FROM paychecks WHERE year(day) BETWEEN 2023 AND 2025),
recent_gifts AS (SELECT * FROM gift_lines WHERE year(day) BETWEEN 2023 AND 2025),
hotel_totals AS (
    SELECT h.id AS property_id, h.name AS property_name, h.city, h.state,
           coalesce(list_sum([room.room_count FOR room IN h.rooms]), 0)::BIGINT AS room_total,
           (SELECT coalesce(sum(worth), 0) FROM revenue_lines WHERE property_id = h.id) AS hotel_revenue,
           (SELECT coalesce(sum(worth), 0) FROM gift_lines WHERE property_id = h.id) AS gift_shop_revenue
    FROM hotel_property h
),
arrivals AS (
    SELECT *, lead(checkin_date) OVER (PARTITION BY customer_id, property_id ORDER BY checkin_date) AS next_checkin
    FROM (
        SELECT DISTINCT customer_id, property_id, event_date AS checkin_date
        FROM hotel_event WHERE event_code = 'checkin'
    )
),
stays AS (
    SELECT a.customer_id, a.property_id, a.checkin_date, min(e.event_date) AS checkout_date,
           (min(e.event_date) - a.checkin_date)::INT AS nights
    FROM arrivals a
    LEFT JOIN (SELECT * FROM hotel_event WHERE event_code = 'checkout') e
        ON e.customer_id = a.customer_id AND e.property_id = a.property_id
        AND e.event_date > a.checkin_date AND e.event_date <= coalesce(a.next_checkin, DATE '9999-12-31')
    GROUP BY a.customer_id, a.property_id, a.checkin_date
),
people AS (
    SELECT source, record_id, id, parts[1] AS first_name, parts[2] AS last_name, parts[3] AS state,
           parts[4] AS email, parts[1:3] AS name_key, NOT list_contains(parts[1:3], '') AS is_named
    FROM (
        SELECT *, [
            lower(regexp_replace(coalesce(part, ''), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'))
            FOR part IN [first_name, last_name, state, email]
        ] AS parts
        FROM (
            SELECT 'hotel' AS source, id AS record_id, id, first_name, last_name, state, email FROM hotel_customer
            UNION ALL
            SELECT 'gift', doc_id, id, first_name, last_name, state, email FROM gift_customers
        )
    )
),
hotel_people AS (SELECT * FROM people WHERE source = 'hotel'),
gift_people AS (SELECT * FROM people WHERE source = 'gift'),
shoppers AS (
    SELECT * FROM gift_people WHERE id IS NOT NULL QUALIFY record_id = max(record_id) OVER (PARTITION BY id)
),
name_keys AS (
    SELECT h.name_key IS NOT NULL AS in_hotel, g.name_key IS NOT NULL AS in_gift
    FROM (SELECT DISTINCT name_key FROM hotel_people) h
    FULL JOIN (SELECT DISTINCT name_key FROM gift_people WHERE is_named) g ON g.name_key = h.name_key
)
