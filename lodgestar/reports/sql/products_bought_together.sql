WITH contents AS (
    SELECT 'hotel' AS source, transaction_id AS basket, description AS product
    FROM transaction_line WHERE coalesce(quantity, 1) > 0 AND description IS NOT NULL
    UNION
    SELECT 'gift', doc_id, item.description
    FROM (SELECT doc_id, unnest(line_items) AS item FROM gift_transactions)
    WHERE coalesce(item.quantity, 1) > 0 AND item.description IS NOT NULL
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY source, product) AS baskets,
           count(DISTINCT basket) OVER (PARTITION BY source) AS all_baskets
    FROM contents
)
SELECT source, a.product AS product_a, b.product AS product_b, count(*) AS baskets_both,
       a.baskets AS baskets_a, b.baskets AS baskets_b, count(*) * a.all_baskets / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b USING (source, basket)
WHERE a.product < b.product
GROUP BY source, a.product, b.product, a.baskets, b.baskets, a.all_baskets
HAVING count(*) >= 2
