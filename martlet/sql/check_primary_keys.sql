SELECT 'shop_users' AS table_name, 'user_id' AS key_column,
       (SELECT count(*) FROM (SELECT user_id FROM shop_users WHERE user_id IS NOT NULL
                              GROUP BY user_id HAVING count(*) > 1))::BIGINT AS duplicate_keys,
       (SELECT count(*) FROM shop_users WHERE user_id IS NULL)::BIGINT AS null_keys
UNION ALL
SELECT 'shop_events', 'event_id',
       (SELECT count(*) FROM (SELECT event_id FROM shop_events WHERE event_id IS NOT NULL
                              GROUP BY event_id HAVING count(*) > 1))::BIGINT,
       (SELECT count(*) FROM shop_events WHERE event_id IS NULL)::BIGINT
UNION ALL
SELECT 'shop_orders', 'order_id',
       (SELECT count(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL
                              GROUP BY order_id HAVING count(*) > 1))::BIGINT,
       (SELECT count(*) FROM shop_orders WHERE order_id IS NULL)::BIGINT
UNION ALL
SELECT 'metrics_snapshot', 'report_date',
       (SELECT count(*) FROM (SELECT report_date FROM metrics_snapshot WHERE report_date IS NOT NULL
                              GROUP BY report_date HAVING count(*) > 1))::BIGINT,
       (SELECT count(*) FROM metrics_snapshot WHERE report_date IS NULL)::BIGINT
