SELECT count(*) AS n_properties,
       if(count(DISTINCT billed) > 1 AND count(DISTINCT sold) > 1, corr(billed, sold), NULL) AS corr_hotel_gift
FROM (
    SELECT (SELECT coalesce(sum(amount), 0)::DOUBLE FROM transact WHERE hotel_id = h.id) AS billed,
           (SELECT coalesce(sum(total), 0) FROM receipts WHERE property_id = h.id AND isfinite(total)) AS sold
    FROM hotel_property h
    WHERE h.id IN (SELECT located_at FROM shops)
)
