-- The hotel customers who share the email of each fully named gift customer.
SELECT g.record_id AS doc_id, list(h.id) AS customer_ids
FROM gift_people g JOIN hotel_people h USING (email)
WHERE contains(email, '@') AND g.is_named
GROUP BY g.record_id
