WITH postings AS (
    SELECT 'transact' AS table_name, id AS own_key, amount::DECIMAL(28, 2) AS worth,
           struct_update(t, id := 0)::VARCHAR AS content
    FROM transact t
    UNION ALL
    SELECT 'payroll', id, gross_pay::DECIMAL(20, 0) * 0.01, struct_update(p, id := 0)::VARCHAR FROM payroll p
    UNION ALL
    SELECT 'gift_transactions', doc_id, rounded_total, struct_update(r, doc_id := 0)::VARCHAR FROM receipts r
),
judged AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, own_key) > 1 AS is_redelivery,
           own_key > min(own_key) OVER (PARTITION BY table_name, content) AS has_new_key
    FROM postings
)
SELECT table_name, count(own_key) AS row_count,
       count(*) FILTER (has_new_key AND NOT is_redelivery) AS repeats,
       coalesce(sum(worth) FILTER (has_new_key AND NOT is_redelivery), 0) AS overstated,
       count(*) FILTER (is_redelivery) AS redeliveries, coalesce(sum(worth) FILTER (is_redelivery), 0) AS redelivered
FROM unnest(['transact', 'payroll', 'gift_transactions']) tables(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
