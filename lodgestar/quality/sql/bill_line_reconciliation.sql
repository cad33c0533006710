SELECT coalesce(t.id, l.transaction_id) AS transaction_id,
       CASE WHEN t.id IS NULL THEN 'no_bill' WHEN n IS NULL THEN 'no_lines' ELSE 'amount_differs' END AS finding,
       amount AS bill_amount, coalesce(n, 0) AS line_count, coalesce(worth, 0) AS line_sum,
       coalesce(amount, 0) - coalesce(worth, 0) AS difference
FROM transact t
FULL JOIN (
    SELECT transaction_id, count(*) AS n, sum(amount_per::DECIMAL(28, 2) * quantity) AS worth
    FROM transaction_line GROUP BY ALL
) l ON l.transaction_id = t.id
WHERE amount IS DISTINCT FROM worth
