WITH ev AS (
    SELECT * FROM shop_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
)
SELECT
    u.user_id, username, country, signup_date,
    (SELECT count(*) FROM ev e WHERE e.user_id = u.user_id) AS total_events,
    (SELECT count(DISTINCT CAST(event_date AS DATE)) FROM ev e WHERE e.user_id = u.user_id) AS active_days,
    (SELECT max(event_date) FROM ev e WHERE e.user_id = u.user_id) AS last_event,
    (SELECT count(*) FROM shop_orders o WHERE o.user_id = u.user_id) AS total_orders,
    (SELECT max(order_date) FROM shop_orders o WHERE o.user_id = u.user_id) AS last_order,
    COALESCE((SELECT sum(amount) FROM shop_orders o WHERE o.user_id = u.user_id AND status = 'completed'), 0) AS total_revenue
FROM shop_users u
