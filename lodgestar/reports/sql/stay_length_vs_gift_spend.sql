WITH purchases AS (
    SELECT DISTINCT r.doc_id, r.property_id, r.day, r.rounded_total, s.name_key
    FROM receipts r JOIN shoppers s ON s.id = r.customer_id AND s.is_named
),
per_stay AS (
    SELECT s.nights, count(p.doc_id) AS bought, coalesce(sum(p.rounded_total), 0) AS spent
    FROM stays s
    JOIN hotel_people guest ON guest.id = s.customer_id
    LEFT JOIN purchases p ON p.name_key = guest.name_key AND p.property_id = s.property_id
        AND p.day BETWEEN s.checkin_date AND s.checkout_date
    WHERE s.checkout_date IS NOT NULL
    GROUP BY s.customer_id, s.property_id, s.checkin_date, s.nights
)
SELECT nights, count(*) AS stays, count(*) FILTER (bought > 0) AS buying_stays, sum(bought)::BIGINT AS receipts,
       sum(spent) AS spend, avg(spent)::DOUBLE AS spend_per_stay
FROM per_stay
GROUP BY nights
