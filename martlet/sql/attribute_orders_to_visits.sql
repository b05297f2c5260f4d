WITH ev AS (
    SELECT * FROM shop_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
)
SELECT o.order_id, e.event_id, e.event_date, e.platform, e.session_id
FROM shop_orders o
LEFT JOIN ev e ON e.user_id = o.user_id AND e.event_date < CAST(o.order_date AS DATE) + INTERVAL 1 DAY
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY e.event_date DESC NULLS LAST, e.event_id DESC) = 1
