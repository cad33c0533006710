WITH span AS (
    SELECT coalesce(min(day), DATE '2023-01-01') AS first_day, coalesce(max(day), DATE '2025-12-31') AS last_day
    FROM revenue_lines JOIN calendar USING (day)
),
shown AS (
    SELECT day FROM calendar WHERE day BETWEEN (SELECT first_day FROM span) AND (SELECT last_day FROM span)
),
lines AS (SELECT *, worth - worth % 1 AS dollars FROM revenue_lines JOIN shown USING (day)),
gifts AS (SELECT * FROM gift_lines JOIN shown USING (day)),
visits AS (SELECT * FROM checkins JOIN shown USING (day)),
hotels AS (
    SELECT id, name,
           (SELECT coalesce(sum(dollars), 0) FROM lines WHERE property_id = h.id) AS revenue,
           (SELECT coalesce(sum(worth), 0) FROM gifts WHERE property_id = h.id) AS gift_revenue,
           (SELECT coalesce(sum(dollars), 0) FROM paychecks JOIN shown USING (day) WHERE property_id = h.id) AS paid
    FROM hotel_property h
),
panel_rows AS (
    SELECT 'monthly_revenue_trend' AS panel, sum(dollars) AS amount FROM lines GROUP BY year(day), month(day)
    UNION ALL SELECT 'payment_distribution', sum(dollars) FROM lines GROUP BY payment_method
    UNION ALL (SELECT 'top_properties', sum(dollars) FROM lines GROUP BY property_name ORDER BY 2 DESC LIMIT 10)
    UNION ALL (
        SELECT 'labor_pct_by_property', sum(paid) FROM hotels WHERE revenue > 0 GROUP BY name, revenue
        ORDER BY (100 * sum(paid))::DOUBLE / revenue::DOUBLE DESC, name, revenue DESC LIMIT 10
    )
    UNION ALL
    SELECT 'top_weekend_checkins', count(*) FROM visits
    WHERE property_name IN (SELECT property_name FROM visits GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10)
    GROUP BY property_name, day_type
    UNION ALL (
        SELECT 'top_hotel_vs_gift', gift_revenue FROM hotels WHERE revenue + gift_revenue > 0
        ORDER BY revenue + gift_revenue DESC, id LIMIT 10
    )
    UNION ALL SELECT 'gift_by_category', sum(worth) FROM gifts GROUP BY category
    UNION ALL SELECT 'revenue_vs_amenities', revenue FROM hotels WHERE revenue > 0 GROUP BY name, revenue
    UNION ALL SELECT 'checkin_heatmap', count(*) FROM visits GROUP BY year(day)
)
SELECT panel, count(amount) AS row_count, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS total
FROM unnest([
    'monthly_revenue_trend', 'payment_distribution', 'top_properties', 'labor_pct_by_property',
    'top_weekend_checkins', 'top_hotel_vs_gift', 'gift_by_category', 'revenue_vs_amenities', 'checkin_heatmap'
]) panels(panel)
LEFT JOIN panel_rows USING (panel)
GROUP BY panel
