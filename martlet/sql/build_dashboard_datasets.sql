SELECT 'revenue_by_day' AS dataset, (SELECT count(DISTINCT report_date) FROM metrics_snapshot)::BIGINT AS row_count
UNION ALL SELECT 'new_users_by_day', (SELECT count(DISTINCT report_date) FROM metrics_snapshot)::BIGINT
UNION ALL SELECT 'users_by_country', (SELECT count(*) FROM (SELECT DISTINCT country FROM shop_users))::BIGINT
UNION ALL SELECT 'orders_by_category', (SELECT count(*) FROM (SELECT DISTINCT product_category FROM shop_orders))::BIGINT
UNION ALL SELECT 'total_users', 1::BIGINT
UNION ALL SELECT 'top_revenue_days', least(10, (SELECT count(*) FROM metrics_snapshot WHERE total_revenue IS NOT NULL))::BIGINT
