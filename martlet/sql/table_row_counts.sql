SELECT 'shop_users' AS table_name, (SELECT count(*) FROM shop_users)::BIGINT AS row_count
UNION ALL SELECT 'shop_events', (SELECT count(*) FROM shop_events)::BIGINT
UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders)::BIGINT
