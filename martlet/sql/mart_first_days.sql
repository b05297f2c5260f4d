SELECT report_date, total_users, new_users, total_events, total_orders, total_revenue, avg_order_amount, created_at FROM metrics_snapshot ORDER BY report_date LIMIT 20
