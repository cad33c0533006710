WITH traffic AS (
    SELECT property_id, (SELECT count(*) FROM checkins c WHERE c.property_id = g.property_id) AS visits
    FROM (SELECT DISTINCT property_id FROM gift_lines) g
),
mix AS (
    SELECT if(visits > (SELECT median(visits) FROM traffic), 'high', 'low') AS traffic_tier, category,
           count(*) AS items_sold, sum(worth) AS revenue
    FROM gift_lines JOIN traffic USING (property_id)
    GROUP BY 1, 2
)
SELECT *, if(sum(revenue) OVER tier > 0, 100 * revenue::DOUBLE / sum(revenue) OVER tier, 0) AS share_pct
FROM mix
WINDOW tier AS (PARTITION BY traffic_tier)
