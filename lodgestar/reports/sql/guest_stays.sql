SELECT customer_id, property_id, checkin_date, checkout_date, nights FROM stays
