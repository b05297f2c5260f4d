SELECT 'shop_events' AS child_table,
       count(*)::BIGINT AS orphan_rows, count(DISTINCT e.user_id)::BIGINT AS orphan_keys
FROM shop_events e
WHERE e.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.user_id = e.user_id)
UNION ALL
SELECT 'shop_orders', count(*)::BIGINT, count(DISTINCT o.user_id)::BIGINT
FROM shop_orders o
WHERE o.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.user_id = o.user_id)
