WITH m AS (
    SELECT *, lag(total_users) OVER (ORDER BY report_date) AS prev_users FROM metrics_snapshot
)
SELECT 'null_measure' AS rule,
       count(*) FILTER (WHERE total_users IS NULL OR new_users IS NULL OR total_events IS NULL
                        OR total_orders IS NULL OR total_revenue IS NULL OR avg_order_amount IS NULL)::BIGINT
           AS violations,
       true AS blocking FROM m
UNION ALL
SELECT 'users_fall', count(*) FILTER (WHERE total_users < prev_users)::BIGINT, true FROM m
UNION ALL
SELECT 'orders_without_revenue',
       count(*) FILTER (WHERE total_orders > 0 AND (total_revenue IS NULL OR total_revenue <= 0))::BIGINT, false
FROM m
