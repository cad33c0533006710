SELECT CASE WHEN s.id IS NULL THEN 'anonymous'
            WHEN s.is_named AND s.name_key IN (SELECT name_key FROM hotel_people) THEN 'guest'
            ELSE 'visitor' END AS shopper_type,
       count(*) AS receipts, count(DISTINCT s.id) AS shoppers, sum(rounded_total) AS spend,
       avg(rounded_total)::DOUBLE AS avg_receipt
FROM (SELECT DISTINCT doc_id, customer_id, rounded_total FROM receipts) r
LEFT JOIN shoppers s ON s.id = r.customer_id
GROUP BY 1
