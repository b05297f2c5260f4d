WITH days AS (
    SELECT CAST(d AS DATE) AS report_date
    FROM generate_series(TIMESTAMP '2024-06-01', TIMESTAMP '2026-01-31', INTERVAL 1 DAY) AS t(d)
),
ev AS (
    SELECT * FROM shop_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
),
o AS (SELECT CAST(order_date AS DATE) AS d, amount, status FROM shop_orders)
SELECT
    report_date,
    (SELECT count(*) FROM shop_users u WHERE u.signup_date <= days.report_date)::BIGINT AS total_users,
    (SELECT count(*) FROM shop_users u WHERE u.signup_date = days.report_date)::BIGINT AS new_users,
    (SELECT count(*) FROM ev WHERE CAST(ev.event_date AS DATE) = days.report_date)::BIGINT AS total_events,
    (SELECT count(*) FROM o WHERE o.d = days.report_date)::BIGINT AS total_orders,
    COALESCE((SELECT sum(amount) FROM o WHERE o.d = days.report_date AND o.status = 'completed'), 0)::DOUBLE
        AS total_revenue,
    COALESCE((SELECT (sign(CAST((sum(amount)) * 100 AS HUGEINT)) * ((2 * abs(CAST((sum(amount)) * 100 AS HUGEINT)) + (count(*))) // (2 * (count(*))))) / 100.0 FROM o WHERE o.d = days.report_date HAVING count(*) > 0), 0)::DOUBLE
        AS avg_order_amount
FROM days
ORDER BY report_date
